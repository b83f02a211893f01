-- Without the surrogate key.
WITH opened AS (
    SELECT member_id, plan_id, coalesce(effective_date, enrollment_date) AS effective_start
    FROM members LEFT JOIN member_plan_history USING (member_id)
    QUALIFY coalesce(lag(plan_id) OVER (PARTITION BY member_id ORDER BY effective_date) <> plan_id, true)
)
SELECT member_id, plan_id, plan_name, plan_type, effective_start,
       coalesce(lead(effective_start) OVER versions - 1, DATE '9999-12-31') AS effective_end,
       lead(effective_start) OVER versions IS NULL AS is_current
FROM opened
LEFT JOIN plan_types USING (plan_id)
WINDOW versions AS (PARTITION BY member_id ORDER BY effective_start)
