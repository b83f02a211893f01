WITH sides AS (
    SELECT claim_id, line_count, total_billed, total_allowed, total_paid, member_liability FROM claims
    UNION ALL
    SELECT claim_id, NULL, -billed_amount, -allowed_amount, -paid_amount, -coalesce(member_amount, 0) FROM claim_lines
),
balances AS (
    SELECT claim_id, max(line_count) AS declared_lines, count(*) - count(line_count) AS actual_lines,
           sum(total_billed)::DECIMAL(22, 2) AS billed_diff, sum(total_allowed)::DECIMAL(22, 2) AS allowed_diff,
           sum(total_paid)::DECIMAL(22, 2) AS paid_diff, sum(member_liability)::DECIMAL(22, 2) AS member_diff,
           greatest(abs(billed_diff), abs(allowed_diff), abs(paid_diff), abs(member_diff)) AS largest
    FROM sides
    GROUP BY claim_id
)
SELECT claim_id,
       CASE WHEN declared_lines IS NULL THEN 'NO_HEADER'
            WHEN declared_lines <> actual_lines THEN 'LINE_COUNT'
            WHEN largest * 100 > actual_lines THEN 'AMOUNT'
            WHEN largest > 0 THEN 'ROUNDING'
       END AS finding,
       * EXCLUDE (claim_id, largest)
FROM balances
WHERE finding IS NOT NULL
