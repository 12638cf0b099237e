WITH dated AS (
    SELECT date_trunc('month', date)::DATE AS month_start, if(user_id >= 0, user_id, NULL) AS user_id,
        min(date_trunc('month', date)::DATE) OVER (PARTITION BY user_id) AS first_month
    FROM awards WHERE date IS NOT NULL
),
months AS (
    SELECT month_start, count(*) AS n, count(DISTINCT user_id) AS users,
        count(DISTINCT user_id) FILTER (first_month = month_start) AS new_users
    FROM dated GROUP BY month_start
)
SELECT months.*, sum(months.n) OVER (ORDER BY months.month_start)::BIGINT AS running_total,
    months.n / before.n AS yearly_growth
FROM months LEFT JOIN months before ON before.month_start + INTERVAL 1 YEAR = months.month_start
