SELECT row_number() OVER (ORDER BY n DESC, name NULLS FIRST)::INTEGER AS place, name, n
FROM (SELECT _name AS name, count(*) AS n FROM badges GROUP BY _name)
QUALIFY place <= 20
