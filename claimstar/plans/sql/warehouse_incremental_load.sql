WITH codes AS (
    SELECT source_table, code, DATE '2025-12-31' AS run_date FROM reference_prior
    UNION ALL SELECT unnest(['plan_types', 'diagnosis_codes', 'procedure_codes']), 'N/A', DATE '2025-12-31'
    UNION ALL SELECT 'plan_types', plan_id, DATE '2026-07-06' FROM plan_types
    UNION ALL SELECT 'diagnosis_codes', diagnosis_code, DATE '2026-07-06' FROM diagnosis_codes
    UNION ALL SELECT 'procedure_codes', procedure_code, DATE '2026-07-06' FROM procedure_codes
),
added AS (
    SELECT 'dim_' || split_part(source_table, '_', 1) AS table_name, min(run_date) AS run_date
    FROM codes GROUP BY source_table, code
    UNION ALL SELECT 'dim_date', DATE '2025-12-31' FROM range(DATE '2031-01-01' - DATE '2020-01-01')
    UNION ALL SELECT unnest(['dim_member', 'dim_provider']), DATE '2025-12-31'
    UNION ALL SELECT 'dim_member', run_date FROM {{member_versions_by_run}}
    UNION ALL SELECT 'dim_provider', run_date FROM {{provider_versions_by_run}}
    UNION ALL SELECT if(loads, 'fact_claim', 'dlq_claim_load'), run_date FROM {{claims_taken_by_run}}
    UNION ALL SELECT if(loads, 'fact_claim_line', 'dlq_claim_load'), run_date FROM {{lines_taken_by_run}}
),
reported AS (
    SELECT run_date,
           unnest(['dim_date', 'dim_plan', 'dim_diagnosis', 'dim_procedure', 'dim_member', 'dim_provider',
                   'fact_claim', 'fact_claim_line', 'dlq_claim_load']) AS table_name
    FROM (VALUES (DATE '2025-12-31'), (DATE '2026-07-06')) runs(run_date)
)
SELECT r.run_date, r.table_name, count(a.run_date) AS row_count
FROM reported r
LEFT JOIN added a ON a.table_name = r.table_name AND a.run_date <= r.run_date
GROUP BY ALL
