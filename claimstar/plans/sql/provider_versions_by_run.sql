-- The provider versions after loads on 2025-12-31 and 2026-07-06, each with the run that opened it.
WITH sightings AS (
    SELECT DATE '2025-12-31' AS run_date, p.provider_id, provider_name, specialty,
           coalesce(h.network_status, 'Out-of-Network') AS network_status,
           coalesce(h.effective_date, DATE '2025-12-31') AS effective_start
    FROM providers p
    LEFT JOIN provider_network_history h ON h.provider_id = p.provider_id AND h.effective_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY p.provider_id ORDER BY h.effective_date DESC, provider_network_id DESC) = 1
    UNION ALL
    SELECT DATE '2026-07-06', provider_id, provider_name, specialty, network_status, effective_start
    FROM {{current_providers}}
),
opened AS (SELECT * FROM sightings QUALIFY run_date = min(run_date) OVER (PARTITION BY provider_id, network_status))
SELECT *,
       coalesce(lead(effective_start) OVER runs - 1, DATE '9999-12-31') AS effective_end,
       lead(run_date) OVER runs IS NULL AS is_current
FROM opened
WINDOW runs AS (PARTITION BY provider_id ORDER BY run_date)
