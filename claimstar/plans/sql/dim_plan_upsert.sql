-- Without the surrogate keys. The current row wins over the prior one, and that over the placeholder.
SELECT * EXCLUDE (age), true AS is_active
FROM (
    SELECT 0 AS age, plan_id, plan_name, plan_type, annual_deductible, oop_max FROM plan_types
    UNION ALL
    SELECT 1, code, description, category, annual_deductible, oop_max
    FROM reference_prior WHERE source_table = 'plan_types'
    UNION ALL
    SELECT 2, 'N/A', 'Not Applicable', 'N/A', 0.00, 0.00
)
QUALIFY age = min(age) OVER (PARTITION BY plan_id)
