-- The lines that a first load stores as facts, with unlisted codes replaced by N/A.
SELECT l.* REPLACE (coalesce(p.procedure_code, 'N/A') AS procedure_code,
                    coalesce(d.diagnosis_code, 'N/A') AS diagnosis_code),
       if(p.procedure_code IS NULL, 'N/A', p.category) AS procedure_category,
       if(d.diagnosis_code IS NULL, 'N/A', d.chapter) AS icd_chapter
FROM {{taken_lines}} l
LEFT JOIN procedure_codes p ON p.procedure_code = l.procedure_code
LEFT JOIN diagnosis_codes d ON d.diagnosis_code = l.diagnosis_code
WHERE l.error_type IS NULL
