SELECT claim_id, provider_id, service_date, total_allowed, total_paid,
       (total_paid - total_allowed)::DECIMAL(13, 2) AS overpaid_amount
FROM {{loaded_claims}}
WHERE claim_status = 'Paid' AND total_paid > 1.05 * total_allowed
