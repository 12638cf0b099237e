WITH RECURSIVE earned AS (
    SELECT DISTINCT user_id, name, date FROM awards
    WHERE user_id >= 0 AND name IS NOT NULL AND date IS NOT NULL
), population AS (
    SELECT count(DISTINCT user_id) AS users, greatest(10, users / 100) AS needed FROM earned
), followed AS (
    SELECT DISTINCT []::VARCHAR[] AS names, user_id, TIMESTAMP '-infinity' AS completed FROM earned
    UNION ALL
    SELECT * FROM (
        SELECT list_append(names, name) AS longer, user_id, min(date)
        FROM followed JOIN earned USING (user_id) WHERE date > completed GROUP BY names, name, user_id
    ) QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT needed FROM population)
)
SELECT names, len(names)::INTEGER AS entries, count(*) AS followers,
    count(*) / (SELECT users FROM population) AS support
FROM followed WHERE len(names) > 1 GROUP BY names
