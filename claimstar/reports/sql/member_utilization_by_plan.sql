SELECT *, round(claim_count * 100000 // member_count * 0.01, 1)::DECIMAL(22, 1) AS claims_per_1000_members
FROM (
    SELECT plan_type, strftime(service_date, '%Y-%m') AS year_month, count(*) AS claim_count
    FROM {{loaded_claims}}
    WHERE year(service_date) >= 2026
    GROUP BY ALL
)
LEFT JOIN {{member_month_snapshot}} USING (plan_type, year_month)
ORDER BY year_month, plan_type NULLS LAST
