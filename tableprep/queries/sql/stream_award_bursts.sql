SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n,
    count(*) FILTER (_class = 1) AS gold
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY date) AS burst
    FROM (
        SELECT user_id, date, _class,
            date > lag(date) OVER (PARTITION BY user_id ORDER BY date) + INTERVAL 30 MINUTE AS opens
        FROM messages WHERE user_id >= 0 AND date IS NOT NULL
    )
)
GROUP BY user_id, burst HAVING count(*) >= 3
