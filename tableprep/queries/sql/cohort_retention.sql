WITH dated AS (
    SELECT user_id, badge_year, min(badge_year) OVER (PARTITION BY user_id) AS cohort_year
    FROM awards WHERE user_id >= 0 AND date IS NOT NULL
)
SELECT cohort_year, badge_year - cohort_year AS years_later, count(DISTINCT user_id) AS active_users,
    cohort_users, active_users / cohort_users AS retention
FROM dated JOIN (SELECT cohort_year, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY 1)
    USING (cohort_year)
GROUP BY cohort_year, badge_year, cohort_users
