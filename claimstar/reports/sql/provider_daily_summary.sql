-- Without the surrogate key.
SELECT provider_id, strftime(service_date, '%Y%m%d')::INT AS date_key, count(*) AS claim_count,
       sum(total_paid)::DECIMAL(22, 2) AS daily_paid
FROM {{loaded_claims}}
WHERE claim_status = 'Paid'
GROUP BY ALL
