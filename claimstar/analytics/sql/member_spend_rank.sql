WITH spend AS (
    SELECT year(service_date)::INT AS year_number, member_id, sum(total_paid)::DECIMAL(22, 2) AS total_paid
    FROM claims WHERE claim_status = 'Paid' GROUP BY ALL
)
SELECT *, rank() OVER costliest AS spend_rank, (sum(total_paid) OVER costliest)::DECIMAL(22, 2) AS cumulative_paid,
       round(
           ((cumulative_paid * 10000000)::HUGEINT
               // nullif(sum(total_paid) OVER (PARTITION BY year_number) * 100, 0)::HUGEINT)::BIGINT * 0.001,
           2
       )::DECIMAL(22, 2) AS cumulative_pct
FROM spend
WINDOW costliest AS (PARTITION BY year_number ORDER BY total_paid DESC)
