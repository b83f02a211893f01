WITH reasons AS (
    SELECT provider_id,
           coalesce(
               nullif(translate(trim(denial_reason, ' '),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
               'unspecified'
           ) AS reason,
           count(*) AS denied_claims, sum(total_billed)::DECIMAL(22, 2) AS denied_billed_amount
    FROM claims WHERE claim_status = 'Denied' GROUP BY ALL
)
SELECT *,
       round(denied_claims * 100000 // (sum(denied_claims) OVER (PARTITION BY provider_id))::BIGINT * 0.001, 2)
           ::DECIMAL(5, 2) AS share_pct,
       (row_number() OVER (PARTITION BY provider_id ORDER BY denied_claims DESC, reason))::INT AS reason_rank
FROM reasons
QUALIFY reason_rank <= 3
