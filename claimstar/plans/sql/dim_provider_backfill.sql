-- Works out every one of the 54 runs for every provider.
WITH runs AS (
    SELECT provider_id,
           last_day(unnest(generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))) AS opened_on
    FROM providers
),
found AS (
    SELECT r.*, coalesce(h.network_status, 'Out-of-Network') AS network_status,
           coalesce(h.effective_date, r.opened_on) AS effective_start
    FROM runs r
    LEFT JOIN provider_network_history h
        ON h.provider_id = r.provider_id AND coalesce(h.updated_at::DATE <= r.opened_on, true)
    QUALIFY row_number() OVER (
        PARTITION BY r.provider_id, r.opened_on ORDER BY h.effective_date DESC, h.provider_network_id DESC
    ) = 1
),
opened AS (
    SELECT * FROM found
    QUALIFY lag(network_status) OVER (PARTITION BY provider_id ORDER BY opened_on) IS DISTINCT FROM network_status
)
SELECT *,
       coalesce(lead(effective_start) OVER versions - 1, DATE '9999-12-31') AS effective_end,
       lead(effective_start) OVER versions IS NULL AS is_current
FROM opened
WINDOW versions AS (PARTITION BY provider_id ORDER BY opened_on)
