WITH RECURSIVE links AS (
    SELECT DISTINCT a.id AS one, b.id AS other
    FROM awards a JOIN awards b USING (user_id, date, name) WHERE a.id <> b.id
),
reach(id, member) AS (
    SELECT one, one FROM links
    UNION SELECT id, other FROM reach JOIN links ON member = one
)
SELECT id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
