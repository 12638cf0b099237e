WITH sides AS (
    SELECT dump, _id AS id, count(*) AS n,
        list_sort(list((_userid, _name, _date, _class, _tagbased))) AS versions,
        list_sort(list(DISTINCT [_userid])) AS users, list_sort(list(DISTINCT [_name])) AS names,
        list_sort(list(DISTINCT [_date])) AS dates, list_sort(list(DISTINCT [_class])) AS classes,
        list_sort(list(DISTINCT [_tagbased])) AS flags
    FROM dumps WHERE _id IS NOT NULL GROUP BY dump, _id
)
SELECT id, CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(a.n, 0) AS prev_rows, coalesce(b.n, 0) AS new_rows,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(a.users IS DISTINCT FROM b.users, '_userid', NULL),
        if(a.names IS DISTINCT FROM b.names, '_name', NULL),
        if(a.dates IS DISTINCT FROM b.dates, '_date', NULL),
        if(a.classes IS DISTINCT FROM b.classes, '_class', NULL),
        if(a.flags IS DISTINCT FROM b.flags, '_tagbased', NULL)
    ) END AS changed_columns
FROM (SELECT * FROM sides WHERE dump = 'prev') a
FULL JOIN (SELECT * FROM sides WHERE dump = 'new') b USING (id)
WHERE a.versions IS DISTINCT FROM b.versions
