SELECT name, sum(copies)::BIGINT AS n, count(*)::INTEGER AS classes,
    first(badge_class ORDER BY copies DESC, badge_class) AS usual_class,
    (sum(copies) - max(copies))::BIGINT AS other_rows
FROM (
    SELECT name, badge_class, count(*) AS copies FROM awards
    WHERE NOT tag_based AND name IS NOT NULL AND _class IN (1, 2, 3) GROUP BY ALL
)
GROUP BY name HAVING count(*) > 1
