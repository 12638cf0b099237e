SELECT rule,
    row_number() OVER (
        PARTITION BY rule ORDER BY id NULLS LAST, user_id, name NULLS LAST, raw_class
    )::INTEGER AS place,
    id, user_id, name, raw_class
FROM (
    SELECT 'invalid_class' AS rule, id, NULL::BIGINT AS user_id, NULL::VARCHAR AS name,
        _class AS raw_class
    FROM awards WHERE invalid_class
    UNION ALL SELECT 'negative_user', id, user_id, _name, NULL FROM awards WHERE negative_user
)
QUALIFY place <= 10
