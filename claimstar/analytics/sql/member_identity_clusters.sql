WITH RECURSIVE tidy AS (
    SELECT member_id, date_of_birth, nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(last_name, ' ')), '') AS last_name, nullif(lower(trim(zip_code, ' ')), '') AS zip_code
    FROM members
),
matches AS (
    SELECT a.member_id AS one, b.member_id AS other
    FROM tidy a JOIN tidy b USING (date_of_birth, first_name)
    WHERE a.last_name = b.last_name OR a.zip_code = b.zip_code
),
reached(member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT r.member_id, m.other FROM reached r JOIN matches m ON m.one = r.other
)
SELECT member_id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY ALL
