WITH sizes AS (
    SELECT (SELECT count(*) FROM badges_prev) AS prev_rows, (SELECT count(*) FROM badges) AS new_rows
),
counts AS (
    SELECT rule, count(*) FILTER (broken AND dump = 'prev') AS prev_violations,
        count(*) FILTER (broken AND dump = 'new') AS new_violations
    FROM (
        SELECT unnest(['null_date', 'null_user', 'null_name', 'invalid_class', 'negative_user',
            'empty_name', 'padded_name', 'placeholder_name']) AS rule
    )
    LEFT JOIN rule_cells USING (rule) GROUP BY rule
),
verdicts AS (
    SELECT *, 1000 * (new_violations * greatest(prev_rows, 1) - prev_violations * greatest(new_rows, 1))
        <= greatest(prev_rows, 1) * greatest(new_rows, 1) AS passed
    FROM counts, sizes
)
SELECT rule, prev_violations, new_violations, passed, bool_and(passed) OVER () AS published,
    if(bool_and(passed) OVER (), new_rows, prev_rows) AS stored_rows
FROM verdicts
