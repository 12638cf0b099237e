SELECT badge_year, badge_class, count(*) AS n, count(DISTINCT user_id) AS users,
    min(date) AS first_date, max(date) AS last_date
FROM awards GROUP BY badge_year, badge_class
