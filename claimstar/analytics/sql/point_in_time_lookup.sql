SELECT c.claim_id, c.service_date, m.member_plan_id, m.plan_id, n.provider_network_id, n.network_status
FROM claims c
LEFT JOIN member_plan_history m
    ON m.member_id = c.member_id AND c.service_date BETWEEN m.effective_date AND coalesce(m.end_date, 'infinity')
LEFT JOIN provider_network_history n
    ON n.provider_id = c.provider_id AND c.service_date BETWEEN n.effective_date AND coalesce(n.end_date, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY c.claim_id
    ORDER BY m.effective_date DESC, m.member_plan_id DESC, n.effective_date DESC, n.provider_network_id DESC
) = 1
