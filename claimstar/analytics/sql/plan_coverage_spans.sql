-- A span starts on each first day of a period whose eve no period covers.
WITH periods AS (
    SELECT member_id, effective_date AS first_day, coalesce(end_date, DATE '9999-12-31') AS final_day
    FROM member_plan_history
    WHERE first_day <= final_day
),
starts AS (
    SELECT DISTINCT member_id, first_day AS span_start FROM periods a
    WHERE NOT EXISTS (
        FROM periods b WHERE b.member_id = a.member_id AND a.first_day - 1 BETWEEN b.first_day AND b.final_day
    )
),
spans AS (
    SELECT p.member_id, span_start, max(final_day) AS span_end, count(*) AS plan_rows
    FROM periods p
    ASOF JOIN starts s ON s.member_id = p.member_id AND p.first_day >= s.span_start
    GROUP BY ALL
)
SELECT *, (span_start - lag(span_end) OVER (PARTITION BY member_id ORDER BY span_start) - 1)::INT AS gap_days FROM spans
