WITH deliveries AS (SELECT DISTINCT * FROM claim_feed),
outcomes AS (
    SELECT received_at, 'references_known' AS check_name,
           member_id IN (SELECT member_id FROM members) AND provider_id IN (SELECT provider_id FROM providers) AS good
    FROM deliveries
    UNION ALL
    SELECT received_at, 'paid_vs_allowed', total_paid <= 1.05 * total_allowed
    FROM deliveries WHERE claim_status = 'Paid'
)
SELECT received_at::DATE AS received_date, check_name, count(*) AS total_rows_evaluated,
       count(*) FILTER (good) AS passed, count(*) - passed AS failed,
       round(passed * 100000 // count(*) * 0.001, 2)::DECIMAL(5, 2) AS pass_rate_pct,
       if(100 * failed <= count(*), 'PASS', 'FAIL') AS status
FROM outcomes
GROUP BY received_date, check_name
