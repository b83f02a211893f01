SELECT claim_id, delivery_id, processed_date,
       CASE WHEN claim_id IN (SELECT claim_id FROM {{loaded_claims}})
            THEN if(processed_date > DATE '2026-07-06', 'CONFLICT', 'MISSED_UPDATE')
            ELSE if(processed_date > DATE '2026-07-06', 'TAKEN', 'MISSED_CLAIM')
       END AS outcome
FROM claim_feed
WHERE claim_id IS NOT NULL AND processed_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY delivery_id DESC) = 1
