WITH subsets AS (
    SELECT mask & 1 > 0 AS a, mask & 2 > 0 AS b, mask & 4 > 0 AS c, mask & 8 > 0 AS d,
        concat_ws(',', if(a, '_id', NULL), if(b, '_userid', NULL), if(c, '_name', NULL),
            if(d, '_date', NULL)) AS key_columns
    FROM range(1, 16) masks(mask)
),
combinations AS (
    SELECT key_columns, count(*) AS n,
        bool_or(a AND _id IS NULL OR b AND _userid IS NULL OR c AND _name IS NULL
            OR d AND _date IS NULL) AS has_null
    FROM subsets, badges
    GROUP BY key_columns, if(a, _id, NULL), if(b, _userid, NULL), if(c, _name, NULL), if(d, _date, NULL)
)
SELECT key_columns, count(n) AS distinct_keys, count(*) FILTER (n > 1) AS duplicate_keys,
    coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
    coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_rows,
    surplus_rows = 0 AND null_rows = 0 AS is_key
FROM subsets LEFT JOIN combinations USING (key_columns) GROUP BY key_columns
