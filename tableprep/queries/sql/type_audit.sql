WITH expected(column_name, expected_type, typed_as) AS (
    VALUES ('_id', 'bigint', 'bigint'), ('_userid', 'bigint', 'bigint'),
        ('_name', 'string', 'string'), ('_date', 'timestamp', 'timestamp'),
        ('_class', 'int', 'bigint'), ('_tagbased', 'boolean', 'boolean')
)
SELECT 'badges' AS table_name, column_name, expected_type, typed_as AS actual_type, present,
    (SELECT count(*) FROM awards
        WHERE column_name = '_class' AND _class IS NOT NULL AND badge_class IS NULL) AS uncastable
FROM expected JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) AS "\0" FROM badges)
    ON COLUMNS(*) INTO NAME column_name VALUE present
) USING (column_name)
UNION ALL
SELECT 'badges_text', column_name, expected_type, 'string', present,
    (SELECT count(*) FROM text_awards WHERE source = 'badges_text' AND column_name IN failed)
FROM expected JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) AS "\0" FROM badges_text)
    ON COLUMNS(*) INTO NAME column_name VALUE present
) USING (column_name)
