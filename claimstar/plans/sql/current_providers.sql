-- Each provider as a first load on 2026-07-06 stores it: with its latest status, from that status's start.
SELECT p.* EXCLUDE (updated_at),
       coalesce(h.network_status, 'Out-of-Network') AS network_status,
       coalesce(h.effective_date, DATE '2026-07-06') AS effective_start,
       greatest(p.updated_at, h.effective_date::TIMESTAMP) AS source_updated_at
FROM providers p
LEFT JOIN provider_network_history h USING (provider_id)
QUALIFY row_number() OVER (PARTITION BY p.provider_id ORDER BY h.effective_date DESC, h.provider_network_id DESC) = 1
