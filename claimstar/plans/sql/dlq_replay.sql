WITH member_states AS (
    SELECT member_id, coalesce(effective_date, enrollment_date) AS since, plan_id
    FROM members LEFT JOIN member_plan_history USING (member_id)
),
provider_states AS (
    SELECT provider_id, coalesce(effective_date, DATE '2026-07-06') AS since,
           coalesce(network_status, 'Out-of-Network') AS network_status
    FROM providers LEFT JOIN {{network_days}} USING (provider_id)
)
SELECT c.claim_id,
       CASE WHEN m.since IS NULL THEN 'MISSING_MEMBER'
            WHEN p.since IS NULL THEN 'MISSING_PROVIDER'
            WHEN year(c.service_date) NOT BETWEEN 2020 AND 2030 THEN 'MISSING_DATE'
            ELSE 'LOADED'
       END AS outcome,
       if(outcome = 'LOADED', m.plan_id, NULL) AS plan_id,
       if(outcome = 'LOADED', p.network_status, NULL) AS network_status
FROM {{taken_claims}} c
ASOF LEFT JOIN member_states m ON m.member_id = c.member_id AND c.service_date >= m.since
ASOF LEFT JOIN provider_states p ON p.provider_id = c.provider_id AND c.service_date >= p.since
WHERE c.error_type IS NOT NULL
