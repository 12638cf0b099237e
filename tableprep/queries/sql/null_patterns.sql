SELECT concat_ws(',',
        CASE WHEN _id IS NULL THEN '_id' END, CASE WHEN _userid IS NULL THEN '_userid' END,
        CASE WHEN _name IS NULL THEN '_name' END, CASE WHEN _date IS NULL THEN '_date' END,
        CASE WHEN _class IS NULL THEN '_class' END, CASE WHEN _tagbased IS NULL THEN '_tagbased' END
    ) AS pattern,
    count(*) AS n, 100 * count(*) / (SELECT count(*) FROM badges) AS pct
FROM badges GROUP BY pattern
