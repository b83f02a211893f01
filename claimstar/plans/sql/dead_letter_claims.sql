-- Without the letter's id and payload.
SELECT claim_id, error_type, 'Claim header missing dimension key' AS error_detail, TIMESTAMP '2026-07-06' AS created_at
FROM {{taken_claims}}
WHERE error_type IS NOT NULL
