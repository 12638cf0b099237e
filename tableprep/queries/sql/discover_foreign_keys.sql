WITH records AS (
    SELECT 'badges' AS table_name, to_json(t) AS record FROM badges t
    UNION ALL SELECT 'badges_prev', to_json(t) FROM badges_prev t
    UNION ALL SELECT 'badge_feed', to_json(t) FROM badge_feed t
    UNION ALL SELECT 'customer', to_json(t) FROM customer t
    UNION ALL SELECT 'orders', to_json(t) FROM orders t
    UNION ALL SELECT 'lineitem', to_json(t) FROM lineitem t
    UNION ALL SELECT 'part', to_json(t) FROM part t
    UNION ALL SELECT 'supplier', to_json(t) FROM supplier t
    UNION ALL SELECT 'nation', to_json(t) FROM nation t
    UNION ALL SELECT 'region', to_json(t) FROM region t
), cells AS (
    -- As JSON, a text keeps its quotes and so never equals an integer.
    SELECT table_name, column_name, json_extract(record, '/' || column_name)::VARCHAR AS cell,
        count(*) AS n
    FROM records JOIN information_schema.columns USING (table_name)
    WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'VARCHAR') AND cell <> 'null'
    GROUP BY ALL
), totals AS (
    SELECT table_name, column_name, count(*) AS n_values, sum(n) AS n_rows FROM cells GROUP BY ALL
), shared AS (
    SELECT c.table_name AS child_table, c.column_name AS child_column, p.table_name AS parent_table,
        p.column_name AS parent_column, count(*) AS n_values, sum(c.n) AS n_rows
    FROM cells c JOIN cells p USING (cell)
    WHERE c.table_name <> p.table_name OR c.column_name <> p.column_name GROUP BY ALL
)
SELECT child_table, child_column, parent_table, parent_column, c.n_values AS child_values,
    c.n_values - s.n_values AS orphan_values, (c.n_rows - s.n_rows)::BIGINT AS orphan_rows,
    p.n_values AS parent_values, p.n_values = p.n_rows AS parent_unique
FROM shared s
JOIN totals c ON c.table_name = child_table AND c.column_name = child_column
JOIN totals p ON p.table_name = parent_table AND p.column_name = parent_column
WHERE 10 * s.n_values >= 9 * c.n_values
