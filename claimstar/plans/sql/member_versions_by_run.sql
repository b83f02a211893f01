-- The member versions after loads on 2025-12-31 and 2026-07-06, each with the run that opened it.
WITH sightings AS (
    SELECT DATE '2025-12-31' AS run_date, m.member_id, first_name, last_name, state, zip_code, h.plan_id,
           coalesce(h.effective_date, m.enrollment_date) AS effective_start
    FROM members_prior m
    LEFT JOIN member_plan_history h ON h.member_id = m.member_id AND h.effective_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY m.member_id ORDER BY h.effective_date DESC) = 1
    UNION ALL
    SELECT DATE '2026-07-06', member_id, first_name, last_name, state, zip_code, plan_id, effective_start
    FROM {{current_members}}
),
opened AS (
    SELECT * FROM sightings QUALIFY run_date = min(run_date) OVER (PARTITION BY member_id, plan_id, state, zip_code)
)
SELECT o.*, p.plan_type,
       coalesce(lead(effective_start) OVER runs - 1, DATE '9999-12-31') AS effective_end,
       lead(run_date) OVER runs IS NULL AS is_current
FROM opened o
LEFT JOIN plan_types p USING (plan_id)
WINDOW runs AS (PARTITION BY member_id ORDER BY run_date)
