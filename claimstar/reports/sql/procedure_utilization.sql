SELECT year(l.service_date)::INT AS year_number, procedure_code, procedure_category,
       count(*) AS line_count, count(DISTINCT claim_id) AS claim_count, count(DISTINCT member_id) AS member_count,
       sum(coalesce(units, 1))::DECIMAL(22, 2) AS total_units, sum(paid_amount)::DECIMAL(22, 2) AS total_paid,
       median((allowed_amount * 100)::BIGINT) / 100 AS median_allowed
FROM {{loaded_lines}} l
JOIN claims USING (claim_id)
GROUP BY ALL
