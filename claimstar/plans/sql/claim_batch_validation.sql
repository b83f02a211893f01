WITH deliveries AS (SELECT DISTINCT * FROM claim_feed),
cells AS (
    FROM (SELECT delivery_id, COLUMNS(* EXCLUDE (delivery_id, received_at))::VARCHAR FROM deliveries)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id))))
),
limits(column_name, characters) AS (
    VALUES ('claim_id', 30), ('member_id', 20), ('provider_id', 20),
           ('claim_type', 20), ('claim_status', 20), ('denial_reason', 100)
)
SELECT delivery_id, column_name, 'not_null' AS rule
FROM cells WHERE content IS NULL AND column_name NOT IN ('claim_type', 'denial_reason')
UNION ALL
SELECT delivery_id, column_name, 'length' FROM cells JOIN limits USING (column_name) WHERE length(content) > characters
UNION ALL
SELECT delivery_id, 'claim_id', 'unique' FROM deliveries d
WHERE claim_id IN (SELECT claim_id FROM claims)
   OR EXISTS (FROM deliveries o WHERE o.claim_id = d.claim_id AND o.delivery_id <> d.delivery_id)
UNION ALL
SELECT delivery_id, 'member_id', 'foreign_key'
FROM deliveries ANTI JOIN members USING (member_id) WHERE member_id IS NOT NULL
UNION ALL
SELECT delivery_id, 'provider_id', 'foreign_key'
FROM deliveries ANTI JOIN providers USING (provider_id) WHERE provider_id IS NOT NULL
