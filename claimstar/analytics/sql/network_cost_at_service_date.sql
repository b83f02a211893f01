SELECT *, round((total_paid * 1000)::BIGINT // unique_members * 0.001, 2)::DECIMAL(22, 2) AS paid_per_member_per_year
FROM (
    SELECT year(service_date)::INT AS year_number, coalesce(n.network_status, 'Out-of-Network') AS network_status,
           count(DISTINCT member_id) AS unique_members, count(*) AS claim_count,
           sum(total_paid)::DECIMAL(22, 2) AS total_paid
    FROM claims c
    ASOF LEFT JOIN {{network_days}} n ON n.provider_id = c.provider_id AND c.service_date >= n.effective_date
    WHERE claim_status = 'Paid'
    GROUP BY ALL
)
