WITH RECURSIVE names AS (
    SELECT name, count(*) AS n FROM awards WHERE length(name) >= 8 GROUP BY name
),
cuts AS (
    SELECT name, place, name[:place - 1] || name[place + 1:] AS rest
    FROM (SELECT name, unnest(range(1, length(name) + 1)) AS place FROM names)
),
links AS (
    SELECT a.name AS one, b.name AS other FROM cuts a JOIN cuts b USING (place, rest)
    UNION SELECT cuts.name, rest FROM cuts JOIN names ON rest = names.name
    UNION SELECT rest, cuts.name FROM cuts JOIN names ON rest = names.name
),
reach(name, member) AS (
    SELECT name, name FROM names
    UNION SELECT name, other FROM reach JOIN links ON member = one
)
SELECT reach.name, own.n, first(member ORDER BY theirs.n DESC, member) AS proposed_name,
    count(*) AS group_size
FROM reach JOIN names own ON own.name = reach.name JOIN names theirs ON theirs.name = member
GROUP BY reach.name, own.n HAVING count(*) > 1
