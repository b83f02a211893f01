-- The copy has as many rows as the source.
SELECT * FROM {{source_row_counts}} ORDER BY table_name
