SELECT l.claim_id, l.line_number AS claim_line_number,
       CASE WHEN h.outcome <> 'LOADED' THEN 'MISSING_CLAIM'
            WHEN year(l.service_date) NOT BETWEEN 2020 AND 2030 THEN 'MISSING_DATE'
            ELSE 'LOADED'
       END AS outcome,
       l.paid_amount
FROM {{taken_lines}} l
LEFT JOIN {{dlq_replay}} h USING (claim_id)
WHERE l.error_type IS NOT NULL
