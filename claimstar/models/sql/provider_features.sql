-- The features that providers are segmented by.
SELECT provider_id, ln(count(*)) AS log_claims, ln(1 + avg(abs(total_billed))) AS log_billed,
       avg(if(claim_status = 'Denied', 1, 0)) AS denied_share,
       avg(if(claim_type = 'Institutional', 1, 0)) AS institutional_share
FROM claims
GROUP BY ALL
