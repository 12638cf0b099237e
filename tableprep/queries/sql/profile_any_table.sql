WITH measured AS (
    SELECT 'lineitem' AS table_name, * FROM (
        UNPIVOT (
            SELECT {
                total: count(*), present: count(COLUMNS(*)), kinds: count(DISTINCT [COLUMNS(*)]),
                type: typeof(min(COLUMNS(*))), low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR
            } AS "\0" FROM lineitem
        ) ON COLUMNS(*) INTO NAME column_name VALUE facts
    )
    UNION ALL SELECT 'events', * FROM (
        UNPIVOT (
            SELECT {
                total: count(*), present: count(COLUMNS(*)), kinds: count(DISTINCT [COLUMNS(*)]),
                type: typeof(min(COLUMNS(*))), low: min(COLUMNS(*))::VARCHAR, high: max(COLUMNS(*))::VARCHAR
            } AS "\0" FROM events
        ) ON COLUMNS(*) INTO NAME column_name VALUE facts
    )
)
SELECT table_name, column_name, facts.total AS total_rows, facts.total - facts.present AS null_count,
    facts.kinds AS distinct_values,
    CASE WHEN facts.type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(facts.low AS DOUBLE) END AS min_number,
    CASE WHEN facts.type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(facts.high AS DOUBLE) END AS max_number,
    CASE WHEN facts.type = 'TIMESTAMP' THEN try_cast(facts.low AS TIMESTAMP) END AS min_time,
    CASE WHEN facts.type = 'TIMESTAMP' THEN try_cast(facts.high AS TIMESTAMP) END AS max_time
FROM measured
