-- Without the surrogate keys. The current row wins over the prior one, and that over the placeholder.
SELECT diagnosis_code, description AS diagnosis_desc, left(diagnosis_code, 3) AS diagnosis_category,
       chapter AS icd_chapter, true AS is_active
FROM (
    SELECT 0 AS age, * FROM diagnosis_codes
    UNION ALL SELECT 1, code, description, category FROM reference_prior WHERE source_table = 'diagnosis_codes'
    UNION ALL SELECT 2, 'N/A', 'Not Applicable', 'N/A'
)
QUALIFY age = min(age) OVER (PARTITION BY diagnosis_code)
