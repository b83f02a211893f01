-- Without the surrogate key.
SELECT *, DATE '9999-12-31' AS effective_end, true AS is_current FROM {{current_members}}
UNION ALL BY NAME
SELECT 'N/A' AS member_id, 'Not Applicable' AS first_name, 'Not Applicable' AS last_name,
       'N/A' AS plan_id, 'Not Applicable' AS plan_name, 'N/A' AS plan_type,
       DATE '1900-01-01' AS effective_start, DATE '9999-12-31' AS effective_end, false AS is_current
