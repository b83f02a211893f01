SELECT claim_id, c.member_id, service_date, plan_id,
       (sum(member_liability) OVER (PARTITION BY c.member_id, year(service_date) ORDER BY service_date, claim_id))
           ::DECIMAL(22, 2) AS ytd_liability,
       ytd_liability >= annual_deductible AS deductible_met,
       (greatest(ytd_liability, oop_max) - oop_max)::DECIMAL(22, 2) AS over_oop_max
FROM claims c
ASOF LEFT JOIN member_plan_history h ON h.member_id = c.member_id AND c.service_date >= h.effective_date
LEFT JOIN plan_types USING (plan_id)
WHERE claim_status = 'Paid'
