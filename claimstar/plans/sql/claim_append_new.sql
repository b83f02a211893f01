SELECT claim_id, member_id, provider_id, service_date, processed_date, claim_type, claim_status, denial_reason,
       coalesce(total_billed, 0.00) AS total_billed, coalesce(total_allowed, 0.00) AS total_allowed,
       coalesce(total_paid, 0.00) AS total_paid, coalesce(member_liability, 0.00) AS member_liability,
       coalesce(line_count, 0)::SMALLINT AS line_count, TIMESTAMP '2026-08-06' AS etl_loaded_at
FROM claim_feed
ANTI JOIN claims USING (claim_id)
WHERE claim_id IS NOT NULL AND member_id IS NOT NULL AND provider_id IS NOT NULL
  AND service_date IS NOT NULL AND processed_date IS NOT NULL AND claim_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY delivery_id) = 1
