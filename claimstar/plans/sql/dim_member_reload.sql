-- Without the surrogate key.
SELECT * EXCLUDE (run_date) FROM {{member_versions_by_run}}
