SELECT id, user_id, name, date, badge_class, tag_based, badge_year,
    if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS copies
FROM awards
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY (user_id IS NULL)::INTEGER + (name IS NULL)::INTEGER + (date IS NULL)::INTEGER
            + (badge_class IS NULL)::INTEGER + (tag_based IS NULL)::INTEGER,
        date DESC NULLS LAST, user_id NULLS LAST, name NULLS LAST, badge_class NULLS LAST,
        tag_based NULLS LAST
)
