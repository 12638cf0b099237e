SELECT name, count(*) AS spellings, sum(copies)::BIGINT AS n,
    first(_name ORDER BY copies DESC, _name) AS top_spelling, max(copies) AS top_n
FROM (SELECT name, _name, count(*) AS copies FROM awards WHERE name IS NOT NULL GROUP BY ALL)
GROUP BY name HAVING count(*) > 1
