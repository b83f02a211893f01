WITH opened AS (
    SELECT provider_id, network_status, effective_date AS effective_start
    FROM {{network_days}}
    QUALIFY lag(network_status) OVER (PARTITION BY provider_id ORDER BY effective_date) IS DISTINCT FROM network_status
)
SELECT *,
       coalesce(lead(effective_start) OVER versions - 1, DATE '9999-12-31') AS effective_end,
       lead(effective_start) OVER versions IS NULL AS is_current
FROM opened
WINDOW versions AS (PARTITION BY provider_id ORDER BY effective_start)
