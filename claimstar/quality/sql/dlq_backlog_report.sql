WITH letters AS (
    SELECT 'header' AS record_type, claim_id, error_type, outcome, total_paid AS paid, service_date
    FROM {{taken_claims}} JOIN {{dlq_replay}} USING (claim_id)
    UNION ALL
    SELECT 'line', l.claim_id, error_type, outcome, l.paid_amount, service_date
    FROM {{taken_lines}} l JOIN {{dlq_line_replay}} r ON r.claim_id = l.claim_id AND claim_line_number = line_number
)
SELECT record_type, error_type AS first_error, outcome AS latest_outcome,
       count(*) AS error_count, count(DISTINCT claim_id) AS claim_count, sum(paid)::DECIMAL(22, 2) AS paid_amount,
       min(service_date) AS first_service, max(service_date) AS last_service
FROM letters
GROUP BY ALL
ORDER BY error_count DESC
