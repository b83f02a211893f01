-- The payments whose quantiles are estimated.
SELECT specialty, claim_type, list(total_paid ORDER BY total_paid) AS payments
FROM claims
LEFT JOIN providers USING (provider_id)
WHERE claim_status = 'Paid'
GROUP BY ALL
