-- What the member cost model tries to predict.
SELECT m.member_id, coalesce(sum(total_paid), 0)::DECIMAL(22, 2) AS actual_paid
FROM members m
LEFT JOIN claims c
    ON c.member_id = m.member_id AND claim_status = 'Paid' AND service_date BETWEEN '2026-01-01' AND '2026-06-30'
WHERE year(enrollment_date) < 2026
GROUP BY ALL
