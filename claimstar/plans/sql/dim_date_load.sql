WITH served AS (SELECT service_date FROM claims UNION ALL SELECT service_date FROM claim_lines),
spans AS (
    SELECT 2020 AS first_year, 2030 AS last_year
    UNION ALL SELECT year(min(service_date)), year(max(service_date)) FROM served
    WHERE year(service_date) BETWEEN 2010 AND 2040
),
days AS (
    SELECT DISTINCT
        unnest(generate_series(make_date(first_year, 1, 1), make_date(last_year, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM spans
),
holidays(month_day, name) AS (VALUES ('01-01', 'New Years Day'), ('07-04', 'Independence Day'), ('12-25', 'Christmas'))
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date,
       isodow(d)::SMALLINT AS day_of_week, dayname(d) AS day_name, day(d)::SMALLINT AS day_of_month,
       dayofyear(d)::SMALLINT AS day_of_year, weekofyear(d)::SMALLINT AS week_of_year,
       month(d)::SMALLINT AS month_number, monthname(d) AS month_name, strftime(d, '%b') AS month_short,
       quarter(d)::SMALLINT AS quarter_number, concat('Q', quarter(d)) AS quarter_name,
       year(d)::INT AS year_number, strftime(d, '%Y-%m') AS year_month, isodow(d) > 5 AS is_weekend,
       name IS NOT NULL AS is_us_holiday, name AS holiday_name
FROM days
LEFT JOIN holidays ON month_day = strftime(d, '%m-%d')
