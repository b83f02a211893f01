SELECT strftime(service_date, '%Y-%m') AS year_month,
       count(*) AS source_claims,
       count(*) FILTER (fate = 'loaded') AS loaded_claims,
       count(*) FILTER (fate = 'rejected') AS rejected_claims,
       count(*) FILTER (fate = 'skipped') AS skipped_claims,
       sum(total_paid)::DECIMAL(22, 2) AS source_paid,
       sum(if(fate = 'loaded', total_paid, 0))::DECIMAL(22, 2) AS loaded_paid,
       sum(if(fate = 'rejected', total_paid, 0))::DECIMAL(22, 2) AS rejected_paid
FROM (
    SELECT *,
           CASE WHEN processed_date <= DATE '1970-01-01' THEN 'skipped'
                WHEN error_type IS NULL THEN 'loaded'
                ELSE 'rejected'
           END AS fate
    FROM {{classified_claims}}
)
GROUP BY ALL
