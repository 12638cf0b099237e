SELECT source, badge_year, count(*) AS n, count(DISTINCT user_id) AS users,
    count(DISTINCT name) AS names, count(*) FILTER (badge_class = 1) AS gold,
    count(*) FILTER (tag_based) AS tag_awards
FROM (
    SELECT source, badge_year, user_id, name, badge_class, tag_based FROM text_awards
    UNION ALL SELECT 'badges', badge_year, user_id, name, badge_class, tag_based FROM awards
)
GROUP BY source, badge_year
