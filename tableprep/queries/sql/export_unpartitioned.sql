SELECT column_name,
    CASE WHEN column_name IN ('id', 'user_id') THEN 'bigint' WHEN column_name = 'name' THEN 'string'
        WHEN column_name = 'date' THEN 'timestamp' WHEN column_name = 'tag_based' THEN 'boolean'
        ELSE 'int' END AS stored_type,
    facts[1] AS stored_rows, facts[1] - facts[2] AS null_count, facts[3] AS distinct_values
FROM (
    UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT [COLUMNS(*)])] AS "\0"
        FROM (SELECT id, user_id, name, date, badge_class, tag_based, badge_year FROM awards)
    ) ON COLUMNS(*) INTO NAME column_name VALUE facts
)
