SELECT badge_year, row_number() OVER (PARTITION BY badge_year ORDER BY n DESC, name)::INTEGER AS place,
    name, n, holders, n / sum(n) OVER (PARTITION BY badge_year) AS share
FROM (
    SELECT badge_year, name, count(*) AS n, count(DISTINCT user_id) AS holders
    FROM awards WHERE date IS NOT NULL AND name IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
