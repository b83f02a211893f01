-- Ratios here and elsewhere are cut off one digit further with // and then rounded, which is exact.
WITH paid AS (
    SELECT provider_name, specialty,
           (sum(total_paid) FILTER (year(service_date) = 2026))::DECIMAL(22, 2) AS cy_paid,
           (sum(total_paid) FILTER (year(service_date) = 2025))::DECIMAL(22, 2) AS py_paid
    FROM {{loaded_claims}}
    WHERE claim_status = 'Paid'
    GROUP BY ALL
)
SELECT provider_name, specialty, cy_paid, py_paid,
       (cy_paid - coalesce(py_paid, 0))::DECIMAL(22, 2) AS yoy_diff,
       round((yoy_diff * 1000000)::BIGINT // nullif(py_paid * 100, 0)::BIGINT * 0.01, 1)::DECIMAL(22, 1) AS yoy_pct,
       rank() OVER (ORDER BY cy_paid DESC) AS rank_cy
FROM (SELECT * EXCLUDE (py_paid) FROM paid WHERE cy_paid IS NOT NULL)
LEFT JOIN (SELECT provider_name, py_paid FROM paid WHERE py_paid IS NOT NULL) USING (provider_name)
ORDER BY cy_paid DESC, provider_name, specialty NULLS LAST, py_paid NULLS LAST
LIMIT 20
