SELECT claim_id, line_count AS declared_lines, count(claim_line_id) AS lines_seen,
       coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS lines_paid,
       CASE sign(count(claim_line_id) - line_count)
           WHEN -1 THEN 'WAITING' WHEN 0 THEN 'COMPLETE' WHEN 1 THEN 'EXCESS' ELSE 'NO_HEADER'
       END AS state
FROM claims
FULL JOIN claim_lines USING (claim_id)
GROUP BY claim_id, line_count
