-- The true values behind the estimate of each diagnosis category's yearly claims.
SELECT year(service_date)::INT AS year_number, coalesce(left(d.diagnosis_code, 3), 'N/A') AS diagnosis_category,
       count(*) AS line_count, sum(paid_amount)::DECIMAL(22, 2) AS total_paid, count(DISTINCT claim_id) AS claim_count
FROM claim_lines l
LEFT JOIN diagnosis_codes d ON d.diagnosis_code = l.diagnosis_code
GROUP BY ALL
