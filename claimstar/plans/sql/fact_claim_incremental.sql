-- Without the surrogate key.
SELECT claim_id, run_date AS load_date, member_start, member_current, provider_start, provider_current, total_paid
FROM {{claims_taken_by_run}}
WHERE loads
