SELECT claim_id, delivery_id, received_at, processed_date, claim_status, denial_reason, total_paid,
       count(*) OVER (PARTITION BY claim_id) AS version_count
FROM {{usable_deliveries}}
QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY claim_id)
