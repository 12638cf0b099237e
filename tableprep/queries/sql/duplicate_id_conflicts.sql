SELECT _id AS id, count(*) AS n,
    count(DISTINCT (_userid, _name, _date, _class, _tagbased)) AS versions,
    concat_ws(',',
        CASE WHEN count(DISTINCT [_userid]) > 1 THEN '_userid' END,
        CASE WHEN count(DISTINCT [_name]) > 1 THEN '_name' END,
        CASE WHEN count(DISTINCT [_date]) > 1 THEN '_date' END,
        CASE WHEN count(DISTINCT [_class]) > 1 THEN '_class' END,
        CASE WHEN count(DISTINCT [_tagbased]) > 1 THEN '_tagbased' END
    ) AS differing_columns
FROM badges WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1
