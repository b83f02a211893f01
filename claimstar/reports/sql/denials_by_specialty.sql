SELECT specialty, claim_type, count(*) AS total_claims, count(refused) AS denied_claims,
       round(count(refused) * 100000 // count(*) * 0.001, 2)::DECIMAL(5, 2) AS denial_rate_pct,
       coalesce(sum(refused), 0)::DECIMAL(22, 2) AS denied_billed_amount
FROM (SELECT *, if(claim_status = 'Denied', total_billed, NULL) AS refused FROM {{loaded_claims}})
WHERE year(service_date) = 2026
GROUP BY ALL
HAVING total_claims > 100
ORDER BY denial_rate_pct DESC
