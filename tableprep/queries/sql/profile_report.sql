SELECT 'rows' AS section, 'total' AS item, count(*) AS n FROM badges
UNION ALL SELECT 'nulls', item, n FROM (
    UNPIVOT (
        SELECT count(*) - count(_id) AS Id, count(*) - count(_userid) AS UserId,
            count(*) - count(_name) AS Name, count(*) - count(_date) AS Date,
            count(*) - count(_class) AS Class, count(*) - count(_tagbased) AS TagBased
        FROM badges
    ) ON COLUMNS(*) INTO NAME item VALUE n
)
UNION ALL SELECT 'class', coalesce(_class::VARCHAR, 'null'), count(*) FROM badges GROUP BY _class
UNION ALL SELECT 'tag_based', coalesce(_tagbased::VARCHAR, 'null'), count(*) FROM badges GROUP BY _tagbased
UNION ALL SELECT 'checks', item, n FROM (
    UNPIVOT (
        SELECT (SELECT count(*) FROM (SELECT DISTINCT _name FROM badges)) AS unique_names,
            (SELECT count(*) FROM (SELECT 1 FROM badges GROUP BY _id HAVING count(*) > 1)) AS duplicate_ids,
            count(*) FILTER (null_date) AS null_dates,
            count(*) FILTER (null_user) AS null_user_ids,
            count(*) FILTER (null_name) AS null_names,
            count(*) FILTER (invalid_class) AS invalid_classes,
            count(*) FILTER (negative_user) AS negative_user_ids,
            count(*) FILTER (empty_name) AS empty_names,
            count(*) FILTER (padded_name) AS padded_names,
            count(*) FILTER (placeholder_name) AS placeholder_names
        FROM awards
    ) ON COLUMNS(*) INTO NAME item VALUE n
)
