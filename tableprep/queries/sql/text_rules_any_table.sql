WITH cells AS (
    SELECT 'badges_text' AS table_name, column_name, value, true AS is_cell FROM badges_text
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (_id, _userid, _name, _date, _class, _tagbased))
    UNION ALL SELECT 'documents', column_name, value, true FROM documents
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (text, lang, source))
    UNION ALL SELECT 'badges_text', unnest(['_id', '_userid', '_name', '_date', '_class', '_tagbased']),
        NULL, false
    UNION ALL SELECT 'documents', unnest(['text', 'lang', 'source']), NULL, false
)
SELECT table_name, column_name,
    count(*) FILTER (is_cell AND value IS NULL) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS empty_count,
    count(*) FILTER (trim(value, ' ') <> value) AS padded_count,
    count(*) FILTER (lower(trim(value, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', ''))
        AS placeholder_count,
    count(DISTINCT [value]) FILTER (is_cell) AS distinct_raw,
    count(DISTINCT [lower(trim(value, ' '))]) FILTER (is_cell) AS distinct_clean
FROM cells GROUP BY table_name, column_name
