SELECT name, received_at AS last_seen, lead(received_at) OVER arrivals AS resumed_at,
    (sum(n) OVER arrivals)::BIGINT AS messages_before
FROM (SELECT name, received_at, count(*) AS n FROM messages WHERE name IS NOT NULL GROUP BY ALL)
WINDOW arrivals AS (PARTITION BY name ORDER BY received_at)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM messages))
    > last_seen + INTERVAL 168 HOURS
