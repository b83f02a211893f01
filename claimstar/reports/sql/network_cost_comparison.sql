SELECT *, round((total_paid * 1000)::BIGINT // unique_members * 0.001, 2)::DECIMAL(22, 2) AS paid_per_member_per_year
FROM (
    SELECT year(service_date)::INT AS year_number, network_status, count(DISTINCT member_id) AS unique_members,
           count(*) AS claim_count, sum(total_paid)::DECIMAL(22, 2) AS total_paid
    FROM {{loaded_claims}}
    WHERE claim_status = 'Paid' AND year(service_date) >= 2025
    GROUP BY ALL
)
ORDER BY ALL
