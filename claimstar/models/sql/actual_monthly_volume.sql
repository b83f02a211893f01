-- What the volume forecast tries to predict, and the same month a year earlier as a yardstick.
WITH served AS (SELECT specialty, service_date FROM claims LEFT JOIN providers USING (provider_id)),
wanted AS (
    SELECT specialty, unnest(generate_series(1, 6)) AS month_number
    FROM (SELECT DISTINCT specialty FROM served WHERE year(service_date) BETWEEN 2022 AND 2025)
)
SELECT w.specialty, '2026-0' || month_number AS year_month,
       count(*) FILTER (year(service_date) = 2026) AS actual_claims,
       count(*) FILTER (year(service_date) = 2025) AS year_before
FROM wanted w
LEFT JOIN served s ON s.specialty IS NOT DISTINCT FROM w.specialty AND month(service_date) = month_number
GROUP BY ALL
