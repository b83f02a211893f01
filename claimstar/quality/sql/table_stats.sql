-- With the exact distinct counts, which the job estimates.
WITH cells AS (
    SELECT 'members' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'claims', * FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'claim_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM claim_lines)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(content) AS null_count,
       max(length(content)) FILTER (data_type = 'VARCHAR') AS max_length, count(DISTINCT content) AS distinct_count
FROM cells
JOIN information_schema.columns USING (table_name, column_name)
GROUP BY ALL
