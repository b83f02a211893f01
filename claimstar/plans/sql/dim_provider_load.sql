-- Without the surrogate key.
SELECT *, DATE '9999-12-31' AS effective_end, true AS is_current FROM {{current_providers}}
UNION ALL BY NAME
SELECT 'N/A' AS provider_id, 'Not Applicable' AS provider_name, 'N/A' AS provider_type,
       'N/A' AS specialty, 'N/A' AS network_status,
       DATE '1900-01-01' AS effective_start, DATE '9999-12-31' AS effective_end, false AS is_current
