SELECT code_set, o.code, count(*) AS line_count, count(DISTINCT claim_id) AS claim_count,
       sum(paid_amount)::DECIMAL(22, 2) AS paid_amount, earlier.code IS NOT NULL AS was_listed
FROM (
    SELECT 'procedure' AS code_set, procedure_code AS code, claim_id, paid_amount
    FROM claim_lines ANTI JOIN procedure_codes USING (procedure_code)
    UNION ALL
    SELECT 'diagnosis', diagnosis_code, claim_id, paid_amount
    FROM claim_lines ANTI JOIN diagnosis_codes USING (diagnosis_code)
) o
LEFT JOIN reference_prior earlier ON earlier.code = o.code AND earlier.source_table = o.code_set || '_codes'
GROUP BY ALL
