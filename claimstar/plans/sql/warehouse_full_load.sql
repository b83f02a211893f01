SELECT 'dim_date' AS table_name, DATE '2031-01-01' - DATE '2020-01-01' AS row_count, NULL::DECIMAL(22, 2) AS paid_total
UNION ALL SELECT 'dim_plan', count(*) + 1, NULL FROM plan_types WHERE plan_id <> 'N/A'
UNION ALL SELECT 'dim_diagnosis', count(*) + 1, NULL FROM diagnosis_codes WHERE diagnosis_code <> 'N/A'
UNION ALL SELECT 'dim_procedure', count(*) + 1, NULL FROM procedure_codes WHERE procedure_code <> 'N/A'
UNION ALL SELECT 'dim_member', count(*) + 1, NULL FROM members
UNION ALL SELECT 'dim_provider', count(*) + 1, NULL FROM providers
UNION ALL SELECT 'fact_claim', count(*), coalesce(sum(total_paid), 0)::DECIMAL(22, 2) FROM {{loaded_claims}}
UNION ALL SELECT 'fact_claim_line', count(*), coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) FROM {{loaded_lines}}
UNION ALL SELECT 'dlq_claim_load', count(error_type), NULL
FROM (SELECT error_type FROM {{taken_claims}} UNION ALL SELECT error_type FROM {{taken_lines}})
