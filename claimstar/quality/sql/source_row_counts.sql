SELECT 'plan_types' AS table_name, count(*) AS row_count FROM plan_types
UNION ALL SELECT 'diagnosis_codes', count(*) FROM diagnosis_codes
UNION ALL SELECT 'procedure_codes', count(*) FROM procedure_codes
UNION ALL SELECT 'members', count(*) FROM members
UNION ALL SELECT 'member_plan_history', count(*) FROM member_plan_history
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'provider_network_history', count(*) FROM provider_network_history
UNION ALL SELECT 'claims', count(*) FROM claims
UNION ALL SELECT 'claim_lines', count(*) FROM claim_lines
ORDER BY ALL
