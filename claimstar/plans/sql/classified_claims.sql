-- Every claim with the attributes of its member and provider, and the reason a first load would reject it.
SELECT c.*, m.state AS member_state, m.plan_type, m.enrollment_date,
       p.provider_name, p.specialty, p.network_status,
       CASE WHEN m.member_id IS NULL OR c.service_date < m.effective_start THEN 'MISSING_MEMBER'
            WHEN p.provider_id IS NULL OR c.service_date < p.effective_start THEN 'MISSING_PROVIDER'
            WHEN year(c.service_date) NOT BETWEEN 2020 AND 2030 THEN 'MISSING_DATE'
       END AS error_type
FROM claims c
LEFT JOIN {{current_members}} m ON m.member_id = c.member_id
LEFT JOIN {{current_providers}} p ON p.provider_id = c.provider_id
