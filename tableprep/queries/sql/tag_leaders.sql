SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY best_class, reached_at, user_id)::INTEGER AS place,
    user_id, best_class, reached_at, count(*) OVER (PARTITION BY tag) AS holders
FROM (
    SELECT name AS tag, user_id, min(badge_class) AS best_class,
        first(date ORDER BY badge_class, date) AS reached_at
    FROM awards
    WHERE tag_based AND name IS NOT NULL AND date IS NOT NULL AND _class IN (1, 2, 3) AND user_id >= 0
    GROUP BY name, user_id
)
QUALIFY place <= 3
