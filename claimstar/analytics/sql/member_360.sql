WITH diagnoses AS (
    SELECT member_id, diagnosis_code AS top_diagnosis
    FROM claim_lines JOIN claims USING (claim_id)
    WHERE diagnosis_code IS NOT NULL
    GROUP BY member_id, diagnosis_code
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, diagnosis_code) = 1
)
SELECT member_id, plan_id, count(claim_id) AS claim_count,
       count(*) FILTER (claim_status = 'Denied') AS denied_claims, count(DISTINCT provider_id) AS provider_count,
       sum(if(claim_status = 'Paid', total_paid, 0))::DECIMAL(22, 2) AS total_paid,
       sum(if(claim_status = 'Paid', member_liability, 0))::DECIMAL(22, 2) AS member_liability,
       min(service_date) AS first_service, max(service_date) AS last_service, top_diagnosis
FROM {{current_members}}
LEFT JOIN claims USING (member_id)
LEFT JOIN diagnoses USING (member_id)
GROUP BY ALL
