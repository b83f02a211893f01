WITH paused AS (
    SELECT *, service_date - lag(service_date) OVER (PARTITION BY member_id ORDER BY service_date) AS pause FROM claims
),
numbered AS (
    SELECT *, (1 + count(*) FILTER (pause > 30) OVER (PARTITION BY member_id ORDER BY service_date))::INT
        AS episode_number
    FROM paused
)
SELECT member_id, episode_number, min(service_date) AS start_date, max(service_date) AS end_date,
       count(*) AS claim_count, count(DISTINCT provider_id) AS provider_count,
       sum(if(claim_status = 'Paid', total_paid, 0))::DECIMAL(22, 2) AS total_paid
FROM numbered
GROUP BY ALL
