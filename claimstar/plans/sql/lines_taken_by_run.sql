-- The lines that loads on 2025-12-31 and 2026-07-06 take, and whether each run loads them.
WITH seen AS (
    SELECT DATE '2025-12-31' AS run_date, claim_id, processed_date FROM claims
    WHERE processed_date <= DATE '2025-12-31' AND coalesce(year(updated_at) < 2026, true)
    UNION ALL
    SELECT DATE '2026-07-06', claim_id, processed_date FROM claims
),
tried AS (
    SELECT c.run_date, c.processed_date, l.*,
           h.claim_id IS NOT NULL AND year(l.service_date) BETWEEN 2020 AND 2030 AS loads
    FROM seen c
    JOIN claim_lines l ON l.claim_id = c.claim_id
    LEFT JOIN {{claims_taken_by_run}} h ON h.claim_id = c.claim_id AND h.loads AND h.run_date <= c.run_date
    WHERE c.processed_date > DATE '1970-01-01'
)
SELECT * FROM tried
WHERE run_date = DATE '2025-12-31'
   OR processed_date > DATE '2025-12-31'
   OR NOT EXISTS (FROM tried WHERE run_date = DATE '2025-12-31' AND loads)
