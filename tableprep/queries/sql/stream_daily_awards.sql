SELECT date::DATE AS award_day, _class AS raw_class, count(*) AS n,
    count(*) FILTER (received_at > date + INTERVAL 24 HOUR) AS late
FROM messages WHERE date IS NOT NULL GROUP BY award_day, raw_class
