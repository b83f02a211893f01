-- Without the surrogate keys. The current row wins over the prior one, and that over the placeholder.
SELECT procedure_code, description AS procedure_desc, category AS procedure_category, true AS is_active
FROM (
    SELECT 0 AS age, * FROM procedure_codes
    UNION ALL SELECT 1, code, description, category FROM reference_prior WHERE source_table = 'procedure_codes'
    UNION ALL SELECT 2, 'N/A', 'Not Applicable', 'N/A'
)
QUALIFY age = min(age) OVER (PARTITION BY procedure_code)
