SELECT * EXCLUDE (updated_at, received_at),
       CASE WHEN delivery_id IS NULL THEN 'kept'
            WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'replaced'
            ELSE 'inserted'
       END AS action
FROM (FROM claims UNION ALL BY NAME FROM {{usable_deliveries}})
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY delivery_id DESC NULLS LAST) = 1
