SELECT table_name, year(service_date)::INT AS service_year, count(*) AS row_count,
       strftime(min(service_date), '%Y%m%d')::INT AS min_date_key,
       strftime(max(service_date), '%Y%m%d')::INT AS max_date_key,
       sum(paid)::DECIMAL(22, 2) AS paid_total
FROM (
    SELECT 'fact_claim' AS table_name, service_date, total_paid AS paid FROM {{loaded_claims}}
    UNION ALL SELECT 'fact_claim_line', service_date, paid_amount FROM {{loaded_lines}}
)
GROUP BY ALL
