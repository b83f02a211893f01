WITH months AS (
    SELECT strftime(service_date, '%Y-%m') AS year_month, count(*) AS claim_count,
           sum(total_paid)::DECIMAL(22, 2) AS paid_amount
    FROM {{loaded_claims}}
    WHERE service_date >= DATE '2026-07-01'
       OR service_date >= DATE '2024-07-01' AND processed_date <= DATE '2026-07-01'
    GROUP BY ALL
)
SELECT *,
       round((sum(claim_count) OVER recent * 10)::BIGINT // count(*) OVER recent * 0.1)::BIGINT AS rolling_3mo_claims,
       round((sum(paid_amount) OVER recent * 1000)::BIGINT // count(*) OVER recent * 0.001, 2)::DECIMAL(22, 2)
           AS rolling_3mo_paid
FROM months
WINDOW recent AS (ORDER BY year_month ROWS 2 PRECEDING)
