-- Unknown codes count as the code N/A, and so take its chapter if it is listed.
SELECT *, rank() OVER (ORDER BY total_paid DESC) AS spend_rank
FROM (
    SELECT left(diagnosis_code, 3) AS diagnosis_category, if(description IS NULL, 'N/A', chapter) AS icd_chapter,
           count(DISTINCT claim_id) AS claim_count, sum(paid_amount)::DECIMAL(22, 2) AS total_paid,
           round((sum(paid_amount) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(12, 2) AS avg_paid_per_line
    FROM {{loaded_lines}}
    LEFT JOIN diagnosis_codes USING (diagnosis_code)
    WHERE year(service_date) = 2026
    GROUP BY ALL
)
ORDER BY spend_rank
