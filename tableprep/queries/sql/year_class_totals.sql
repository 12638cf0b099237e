SELECT 'year_class' AS grain, badge_year, badge_class, count(*) AS n, count(DISTINCT user_id) AS users
FROM awards GROUP BY badge_year, badge_class
UNION ALL SELECT 'year', badge_year, NULL, count(*), count(DISTINCT user_id) FROM awards GROUP BY badge_year
UNION ALL SELECT 'class', NULL, badge_class, count(*), count(DISTINCT user_id) FROM awards GROUP BY badge_class
UNION ALL SELECT 'total', NULL, NULL, count(*), count(DISTINCT user_id) FROM awards
