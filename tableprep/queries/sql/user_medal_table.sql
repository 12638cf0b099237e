SELECT *, rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS place
FROM (
    SELECT user_id, count(*) AS awards, count(*) FILTER (_class = 1) AS gold,
        count(*) FILTER (_class = 2) AS silver, count(*) FILTER (_class = 3) AS bronze,
        count(DISTINCT name) AS names, min(date) AS first_date, max(date) AS last_date
    FROM awards WHERE user_id >= 0 GROUP BY user_id
)
