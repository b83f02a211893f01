SELECT claim_id, first_value(claim_id) OVER sent AS original_claim_id, count(*) OVER same_care AS group_size,
       (processed_date - first_value(processed_date) OVER sent)::INT AS days_after, total_paid,
       claim_status = 'Paid' AND count(*) FILTER (claim_status = 'Paid') OVER sent > 1 AS paid_again
FROM claims
WINDOW same_care AS (PARTITION BY member_id, provider_id, service_date, total_billed),
       sent AS (PARTITION BY member_id, provider_id, service_date, total_billed ORDER BY processed_date, claim_id)
QUALIFY row_number() OVER sent > 1
