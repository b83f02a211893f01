-- The weighted links between providers that their referral rank is computed on.
SELECT source, target, count(*) AS weight
FROM (
    SELECT lag(provider_id) OVER visits AS source, provider_id AS target,
           service_date - lag(service_date) OVER visits AS pause
    FROM claims
    WINDOW visits AS (PARTITION BY member_id ORDER BY service_date, claim_id)
)
WHERE source <> target AND pause <= 30
GROUP BY ALL
