WITH loaded AS {{loaded_claims}},
months AS (
    SELECT as_of, strftime(service_date, '%Y-%m') AS year_month, count(*) AS claim_count,
           sum(total_paid)::DECIMAL(22, 2) AS paid_amount
    FROM (
        SELECT DATE '2025-12-31' AS as_of, * FROM loaded
        WHERE service_date >= DATE '2023-12-31' AND processed_date <= DATE '2025-12-31'
        UNION ALL
        SELECT DATE '2026-07-06', * FROM loaded WHERE service_date >= DATE '2024-07-06'
    )
    GROUP BY ALL
)
SELECT *,
       round((sum(claim_count) OVER recent * 10)::BIGINT // count(*) OVER recent * 0.1)::BIGINT AS rolling_3mo_claims,
       round((sum(paid_amount) OVER recent * 1000)::BIGINT // count(*) OVER recent * 0.001, 2)::DECIMAL(22, 2)
           AS rolling_3mo_paid
FROM months
WINDOW recent AS (PARTITION BY as_of ORDER BY year_month ROWS 2 PRECEDING)
