SELECT make_date(enrolled_in, 1, 1) AS cohort_year, count(*) AS cohort_size,
       round((sum(visits) * 1000)::BIGINT // count(*) * 0.001, 2)::DECIMAL(12, 2) AS avg_claims_first_year,
       median(visits) AS median_claims
FROM (
    SELECT member_id, year(enrollment_date) AS enrolled_in, count(*) AS visits
    FROM {{loaded_claims}}
    WHERE enrollment_date <= service_date AND service_date <= enrollment_date + INTERVAL 1 YEAR
    GROUP BY ALL
)
WHERE enrolled_in >= 2022
GROUP BY ALL
ORDER BY ALL
