SELECT provider_id, effective_start AS version_start, count(*) AS early_claims,
       sum(total_billed)::DECIMAL(22, 2) AS early_billed, min(service_date) AS earliest_service,
       count(*) FILTER (coalesce(service_date < first_row, true)) AS before_history
FROM claims
JOIN {{current_providers}} USING (provider_id)
LEFT JOIN (SELECT provider_id, min(effective_date) AS first_row FROM provider_network_history GROUP BY ALL)
    USING (provider_id)
WHERE service_date < effective_start
GROUP BY ALL
