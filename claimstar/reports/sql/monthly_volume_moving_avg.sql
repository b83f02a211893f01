SELECT * EXCLUDE (as_of) FROM {{monthly_summary_refresh}} WHERE as_of = DATE '2026-07-06' ORDER BY year_month
