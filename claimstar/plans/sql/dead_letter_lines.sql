-- Without the letter's id, detail and payload.
SELECT claim_id, line_number AS claim_line_number, error_type, TIMESTAMP '2026-07-06' AS created_at
FROM {{taken_lines}}
WHERE error_type IS NOT NULL
