-- The true values behind the estimate of each provider's yearly members.
SELECT year(service_date)::INT AS year_number, provider_id, count(*) AS claim_count,
       sum(total_paid)::DECIMAL(22, 2) AS total_paid, count(DISTINCT member_id) AS unique_members
FROM claims
WHERE claim_status = 'Paid'
GROUP BY ALL
