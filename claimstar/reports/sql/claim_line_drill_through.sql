SELECT claim_id, line_number, strftime(l.service_date, '%Y-%m') AS year_month, claim_status,
       member_id, member_state, plan_type, provider_name, specialty, network_status,
       procedure_category, icd_chapter, paid_amount
FROM {{loaded_lines}} l
JOIN {{loaded_claims}} USING (claim_id)
