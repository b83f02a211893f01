-- Each member as a first load stores them: with their latest plan, from that plan's start.
SELECT m.* EXCLUDE (updated_at), h.plan_id, p.plan_name, p.plan_type,
       coalesce(h.effective_date, m.enrollment_date) AS effective_start,
       greatest(m.updated_at, h.effective_date::TIMESTAMP) AS source_updated_at
FROM members m
LEFT JOIN member_plan_history h USING (member_id)
LEFT JOIN plan_types p USING (plan_id)
QUALIFY row_number() OVER (PARTITION BY m.member_id ORDER BY h.effective_date DESC) = 1
