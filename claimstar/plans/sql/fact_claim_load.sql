-- Without the surrogate keys.
SELECT claim_id, strftime(service_date, '%Y%m%d')::INT AS date_key, member_id, provider_id,
       service_date, processed_date, claim_type, claim_status, denial_reason,
       total_billed, total_allowed, total_paid, member_liability, line_count,
       TIMESTAMP '2026-07-06' AS etl_loaded_at
FROM {{loaded_claims}}
