SELECT c.claim_id,
       (c.error_type IS NULL)::BIGINT AS header_rows,
       count(l.claim_line_id) - count(l.error_type) AS line_rows,
       (c.error_type IS NOT NULL)::BIGINT + count(l.error_type) AS dead_letters
FROM {{taken_claims}} c
LEFT JOIN {{taken_lines}} l USING (claim_id)
GROUP BY c.claim_id, c.error_type
