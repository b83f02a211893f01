WITH sent AS (SELECT claim_id, count(*) AS lines FROM claim_lines GROUP BY claim_id),
stored AS (SELECT claim_id, count(*) AS lines FROM {{loaded_lines}} GROUP BY claim_id),
judged AS (
    SELECT claim_id, total_paid, coalesce(sent.lines, 0) AS lines,
           CASE WHEN service_date >= DATE '2025-01-06' OR processed_date >= DATE '2025-01-06' THEN 'RECENT'
                WHEN claim_id IN (SELECT claim_id FROM {{loaded_claims}})
                     AND sent.lines IS NOT DISTINCT FROM stored.lines THEN 'ARCHIVED'
                ELSE 'HELD' END AS disposition
    FROM claims LEFT JOIN sent USING (claim_id) LEFT JOIN stored USING (claim_id)
)
SELECT claim_id, disposition, if(disposition = 'ARCHIVED', 0, lines) AS kept_lines,
       if(disposition = 'ARCHIVED', lines, 0) AS archived_lines, total_paid
FROM judged
