WITH cells AS (
    SELECT strftime(service_date, '%Y-%m') AS year_month,
           greatest(date_diff('month', service_date, processed_date), 0)::INT AS lag_months,
           count(*) AS claim_count, sum(total_paid)::DECIMAL(22, 2) AS paid_amount
    FROM claims GROUP BY ALL
)
SELECT *, (sum(claim_count) OVER so_far)::BIGINT AS cumulative_claims,
       (sum(paid_amount) OVER so_far)::DECIMAL(22, 2) AS cumulative_paid,
       round(cumulative_claims * 100000 // (sum(claim_count) OVER (PARTITION BY year_month))::BIGINT * 0.001, 2)
           ::DECIMAL(5, 2) AS complete_pct
FROM cells
WINDOW so_far AS (PARTITION BY year_month ORDER BY lag_months)
