SELECT plan_type, strftime(effective_start, '%Y-%m') AS year_month, count(*) AS member_count
FROM {{current_members}}
GROUP BY ALL
