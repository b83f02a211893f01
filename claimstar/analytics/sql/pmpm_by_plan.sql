WITH covered AS (
    SELECT member_id, first_day, arg_max(plan_id, effective_date) AS plan_id
    FROM member_plan_history
    JOIN generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) months(first_day)
        ON first_day BETWEEN effective_date AND coalesce(end_date, DATE '9999-12-31')
    GROUP BY ALL
),
totals AS (
    SELECT strftime(first_day, '%Y-%m') AS year_month, plan_type,
           count(DISTINCT m.member_id) AS member_count, count(claim_id) AS claim_count,
           sum(if(claim_status = 'Paid', total_paid, 0))::DECIMAL(22, 2) AS total_paid
    FROM covered m
    LEFT JOIN plan_types USING (plan_id)
    LEFT JOIN claims c ON c.member_id = m.member_id AND date_trunc('month', c.service_date) = m.first_day
    GROUP BY ALL
)
SELECT *, round(claim_count * 100000 // member_count * 0.01, 1)::DECIMAL(22, 1) AS claims_per_1000_members,
       round((total_paid * 1000)::BIGINT // member_count * 0.001, 2)::DECIMAL(22, 2) AS paid_pmpm
FROM totals
