WITH RECURSIVE members AS (
    SELECT user_id, len(held) AS names, min(user_id) OVER (PARTITION BY held) AS twin
    FROM (SELECT user_id, list(name ORDER BY name) AS held FROM holdings GROUP BY ALL)
), items AS (
    SELECT twin, names, name FROM members JOIN holdings USING (user_id) WHERE user_id = twin
), links AS (
    SELECT a.twin AS one, b.twin AS other FROM items a JOIN items b USING (name)
    WHERE 10 * least(a.names, b.names) >= 7 * greatest(a.names, b.names)
    GROUP BY a.twin, b.twin, a.names, b.names
    HAVING 10 * count(*) >= 7 * (a.names + b.names - count(*))
), reached AS (
    SELECT one AS twin, one AS origin FROM links GROUP BY one HAVING min(other) = one
    UNION SELECT other, origin FROM reached JOIN links ON one = twin WHERE origin < other
)
SELECT user_id, names, representative, count(*) OVER (PARTITION BY representative) AS group_size
FROM members JOIN (SELECT twin, min(origin) AS representative FROM reached GROUP BY ALL) USING (twin)
QUALIFY group_size > 1
