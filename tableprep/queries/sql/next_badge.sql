SELECT name, row_number() OVER (PARTITION BY name ORDER BY n DESC, next_name)::INTEGER AS place,
    next_name, n, n / sum(n) OVER (PARTITION BY name) AS share
FROM (
    SELECT name, next_name, count(*) AS n
    FROM (
        SELECT name, lead(name) OVER (PARTITION BY user_id ORDER BY date, id NULLS LAST, name) AS next_name
        FROM awards WHERE user_id >= 0 AND date IS NOT NULL AND name IS NOT NULL
    )
    WHERE next_name IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
