-- The claims that loads on 2025-12-31 and 2026-07-06 take, and whether each run loads them.
-- The second run starts from the first one's date, unless that run loaded nothing.
WITH member_versions AS {{member_versions_by_run}},
provider_versions AS {{provider_versions_by_run}},
seen AS (
    SELECT DATE '2025-12-31' AS run_date, * FROM claims
    WHERE processed_date <= DATE '2025-12-31' AND coalesce(year(updated_at) < 2026, true)
    UNION ALL
    SELECT DATE '2026-07-06', * FROM claims
),
tried AS (
    SELECT c.run_date, c.claim_id, c.processed_date, c.total_paid,
           m.effective_start AS member_start, m.is_current AS member_current,
           p.effective_start AS provider_start, p.is_current AS provider_current,
           m.member_id IS NOT NULL AND p.provider_id IS NOT NULL
               AND year(c.service_date) BETWEEN 2020 AND 2030 AS loads
    FROM seen c
    LEFT JOIN member_versions m
        ON m.member_id = c.member_id AND m.run_date <= c.run_date AND c.service_date >= m.effective_start
        AND (m.run_date = c.run_date OR c.service_date <= m.effective_end)
    LEFT JOIN provider_versions p
        ON p.provider_id = c.provider_id AND p.run_date <= c.run_date AND c.service_date >= p.effective_start
        AND (p.run_date = c.run_date OR c.service_date <= p.effective_end)
    WHERE c.processed_date > DATE '1970-01-01'
)
SELECT * FROM tried
WHERE run_date = DATE '2025-12-31'
   OR processed_date > DATE '2025-12-31'
   OR NOT EXISTS (FROM tried WHERE run_date = DATE '2025-12-31' AND loads)
