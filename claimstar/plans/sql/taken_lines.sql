-- The lines that a first load looks at, with the reason it rejects them.
SELECT l.*,
       CASE WHEN c.error_type IS NOT NULL THEN 'MISSING_CLAIM'
            WHEN year(l.service_date) NOT BETWEEN 2020 AND 2030 THEN 'MISSING_DATE'
       END AS error_type
FROM claim_lines l
JOIN {{taken_claims}} c USING (claim_id)
