SELECT cohort_year, count(*) AS users, count(wait) AS gold_users,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_days,
    list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_days
FROM (
    SELECT min(badge_year) AS cohort_year,
        (min(date::DATE) FILTER (_class = 1) - min(date::DATE))::INTEGER AS wait
    FROM awards WHERE user_id >= 0 AND date IS NOT NULL GROUP BY user_id
)
GROUP BY cohort_year
