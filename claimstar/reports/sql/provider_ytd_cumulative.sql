SELECT provider_name, specialty, service_date AS full_date, sum(total_paid)::DECIMAL(22, 2) AS daily_paid,
       (sum(sum(total_paid)) OVER (PARTITION BY provider_id ORDER BY service_date))::DECIMAL(22, 2)
           AS ytd_cumulative_paid,
       if(ytd_cumulative_paid >= 1000000, 'ALERT: >$1M YTD', NULL) AS threshold_flag
FROM {{loaded_claims}}
WHERE claim_status = 'Paid' AND year(service_date) = 2026
GROUP BY provider_id, provider_name, specialty, service_date
QUALIFY ytd_cumulative_paid > 150000
ORDER BY provider_name, service_date
