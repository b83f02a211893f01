SELECT 'member_plan_history' AS table_name, 'member_id' AS column_name, 'foreign_key' AS rule,
       count(*) AS rows_checked, count(*) - count(parent.member_id) AS violations
FROM member_plan_history LEFT JOIN members parent USING (member_id)
UNION ALL SELECT 'member_plan_history', 'plan_id', 'foreign_key', count(*), count(*) - count(parent.plan_id)
FROM member_plan_history LEFT JOIN plan_types parent USING (plan_id)
UNION ALL
SELECT 'provider_network_history', 'provider_id', 'foreign_key', count(*), count(*) - count(parent.provider_id)
FROM provider_network_history LEFT JOIN providers parent USING (provider_id)
UNION ALL SELECT 'claims', 'member_id', 'foreign_key', count(*), count(*) - count(parent.member_id)
FROM claims LEFT JOIN members parent USING (member_id)
UNION ALL SELECT 'claims', 'provider_id', 'foreign_key', count(*), count(*) - count(parent.provider_id)
FROM claims LEFT JOIN providers parent USING (provider_id)
UNION ALL SELECT 'claim_lines', 'claim_id', 'foreign_key', count(*), count(*) - count(parent.claim_id)
FROM claim_lines LEFT JOIN claims parent USING (claim_id)
UNION ALL
SELECT 'claim_lines', 'procedure_code', 'foreign_key', count(*), count(l.procedure_code) - count(parent.procedure_code)
FROM claim_lines l LEFT JOIN procedure_codes parent USING (procedure_code)
UNION ALL
SELECT 'claim_lines', 'diagnosis_code', 'foreign_key', count(*), count(l.diagnosis_code) - count(parent.diagnosis_code)
FROM claim_lines l LEFT JOIN diagnosis_codes parent USING (diagnosis_code)
UNION ALL
SELECT 'claims', 'service_date', 'calendar', count(*), count(*) FILTER (year(service_date) NOT BETWEEN 2020 AND 2030)
FROM claims
UNION ALL
SELECT 'claim_lines', 'service_date', 'calendar', count(*),
       count(*) FILTER (year(service_date) NOT BETWEEN 2020 AND 2030)
FROM claim_lines
UNION ALL SELECT 'claim_lines', 'units', 'not_null', count(*), count(*) - count(units) FROM claim_lines
UNION ALL SELECT 'claim_lines', 'member_amount', 'not_null', count(*), count(*) - count(member_amount) FROM claim_lines
