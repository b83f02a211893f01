WITH changes AS (
    SELECT provider_id, effective_date AS change_date,
           lag(network_status) OVER (PARTITION BY provider_id ORDER BY effective_date) AS old_status,
           network_status AS new_status
    FROM {{network_days}}
    QUALIFY old_status <> new_status
)
SELECT n.*,
       count(*) FILTER (service_date < change_date) AS claims_before,
       sum(if(service_date < change_date, total_paid, 0))::DECIMAL(22, 2) AS paid_before,
       count(*) FILTER (service_date >= change_date) AS claims_after,
       sum(if(service_date >= change_date, total_paid, 0))::DECIMAL(22, 2) AS paid_after
FROM changes n
LEFT JOIN claims c
    ON c.provider_id = n.provider_id AND claim_status = 'Paid'
    AND service_date BETWEEN change_date - 180 AND change_date + 179
GROUP BY ALL
