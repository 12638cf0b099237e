WITH everyone AS (SELECT count(DISTINCT user_id) AS users, greatest(10, users / 50) AS needed FROM holdings),
ones AS (
    SELECT user_id, name, [name] AS names FROM holdings, everyone
    QUALIFY count(*) OVER (PARTITION BY name) >= needed
),
twos AS (
    SELECT user_id, more.name, sets.names || more.names AS names
    FROM ones sets JOIN ones more USING (user_id), everyone WHERE more.name > sets.name
    QUALIFY count(*) OVER (PARTITION BY sets.names, more.name) >= needed
),
threes AS (
    SELECT user_id, more.name, sets.names || more.names AS names
    FROM twos sets JOIN ones more USING (user_id), everyone WHERE more.name > sets.name
    QUALIFY count(*) OVER (PARTITION BY sets.names, more.name) >= needed
),
fours AS (
    SELECT user_id, more.name, sets.names || more.names AS names
    FROM threes sets JOIN ones more USING (user_id), everyone WHERE more.name > sets.name
    QUALIFY count(*) OVER (PARTITION BY sets.names, more.name) >= needed
)
SELECT names, len(names)::INTEGER AS set_size, count(*) AS holders, count(*) / users AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes UNION ALL FROM fours), everyone
GROUP BY names, users
