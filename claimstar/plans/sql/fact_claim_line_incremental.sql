WITH known AS (
    SELECT source_table, code, min(since) AS since
    FROM (
        SELECT source_table, code, DATE '2025-12-31' AS since FROM reference_prior
        UNION ALL SELECT 'procedure_codes', procedure_code, DATE '2026-07-06' FROM procedure_codes
        UNION ALL SELECT 'diagnosis_codes', diagnosis_code, DATE '2026-07-06' FROM diagnosis_codes
    )
    GROUP BY ALL
)
SELECT claim_id, line_number AS claim_line_number, run_date AS load_date,
       coalesce(p.code, 'N/A') AS procedure_code, coalesce(d.code, 'N/A') AS diagnosis_code, paid_amount
FROM {{lines_taken_by_run}} l
LEFT JOIN known p ON p.source_table = 'procedure_codes' AND p.code = l.procedure_code AND p.since <= l.run_date
LEFT JOIN known d ON d.source_table = 'diagnosis_codes' AND d.code = l.diagnosis_code AND d.since <= l.run_date
WHERE loads
