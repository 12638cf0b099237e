SELECT column_name,
    regexp_replace(regexp_replace(value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS n, min(value) AS example
FROM badges_text
UNPIVOT INCLUDE NULLS (value FOR column_name IN (_id, _userid, _date, _class, _tagbased))
GROUP BY column_name, shape
