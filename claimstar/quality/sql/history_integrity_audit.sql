WITH periods AS (
    SELECT 'member_plan_history' AS table_name, member_id AS owner_id, member_plan_id AS row_id,
           effective_date, end_date
    FROM member_plan_history
    UNION ALL
    SELECT 'provider_network_history', provider_id, provider_network_id, effective_date, end_date
    FROM provider_network_history
),
compared AS (
    SELECT *, EXISTS (
        FROM periods b
        WHERE b.table_name = a.table_name AND b.owner_id = a.owner_id AND b.row_id <> a.row_id
          AND greatest(a.effective_date, b.effective_date) <= least(a.end_date, b.end_date, DATE '9999-12-31')
    ) AS shares_a_day
    FROM periods a
)
SELECT table_name, owner_id, count(*) AS row_count, count(*) - count(end_date) AS open_rows,
       count(*) FILTER (end_date < effective_date) AS inverted_rows, count(*) FILTER (shares_a_day) AS overlapping_rows
FROM compared
GROUP BY ALL
HAVING open_rows <> 1 OR inverted_rows > 0 OR overlapping_rows > 0
