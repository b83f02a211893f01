WITH days AS (
    SELECT provider_id, year(service_date)::INT AS year_number, service_date, sum(total_paid) AS paid
    FROM claims WHERE claim_status = 'Paid' GROUP BY ALL
),
running AS (
    SELECT *, sum(paid) OVER (PARTITION BY provider_id, year_number ORDER BY service_date) AS so_far,
           sum(paid) OVER (PARTITION BY provider_id, year_number) AS whole_year
    FROM days
)
SELECT provider_id, year_number, min(service_date) AS crossed_on,
       arg_min(so_far, service_date)::DECIMAL(22, 2) AS paid_at_crossing, whole_year::DECIMAL(22, 2) AS year_paid
FROM running
WHERE so_far >= 1000000
GROUP BY ALL
