SELECT error_type, count(*) AS error_count, min(written) AS first_occurrence, max(written) AS last_occurrence
FROM (SELECT claim_id, error_type FROM {{taken_claims}} UNION ALL SELECT claim_id, error_type FROM {{taken_lines}})
JOIN (SELECT claim_id, coalesce(updated_at, TIMESTAMP '2026-07-06') AS written FROM claims) USING (claim_id)
WHERE error_type IS NOT NULL AND written >= TIMESTAMP '2026-06-29'
GROUP BY ALL
ORDER BY error_count DESC
