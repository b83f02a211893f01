WITH offered AS (SELECT * EXCLUDE (updated_at) FROM members),
earlier AS (SELECT * EXCLUDE (updated_at) FROM members_prior)
SELECT *, 'unchanged' AS action FROM (FROM offered INTERSECT FROM earlier)
UNION ALL
SELECT *, if(member_id IN (SELECT member_id FROM earlier), 'updated', 'inserted')
FROM (FROM offered EXCEPT FROM earlier)
UNION ALL
SELECT *, 'retained' FROM earlier ANTI JOIN offered USING (member_id)
