-- The network row that counts for each provider and day.
SELECT provider_id, effective_date, arg_max(network_status, provider_network_id) AS network_status
FROM provider_network_history
GROUP BY ALL
