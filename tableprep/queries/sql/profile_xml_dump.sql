WITH records AS (SELECT * FROM text_awards WHERE source = 'badge_xml_files')
SELECT 'rows' AS section, 'total' AS item, count(*) AS n FROM records
UNION ALL SELECT 'nulls', item, n FROM (
    UNPIVOT (
        SELECT count(*) - count(r.id) AS Id, count(*) - count(user_id) AS UserId,
            count(*) - count(_name) AS Name, count(*) - count(r.date) AS Date,
            count(*) - count(wide_class) AS Class, count(*) - count(tag_based) AS TagBased
        FROM records r
    ) ON COLUMNS(*) INTO NAME item VALUE n
)
UNION ALL SELECT 'class', coalesce(wide_class::VARCHAR, 'null'), count(*) FROM records GROUP BY wide_class
UNION ALL SELECT 'tag_based', coalesce(tag_based::VARCHAR, 'null'), count(*) FROM records GROUP BY tag_based
UNION ALL SELECT 'checks', item, n FROM (
    UNPIVOT (
        SELECT (SELECT count(*) FROM (SELECT DISTINCT _name FROM records)) AS unique_names,
            (SELECT count(*) FROM (SELECT 1 FROM records GROUP BY id HAVING count(*) > 1)) AS duplicate_ids,
            count(*) FILTER (wide_class NOT IN (1, 2, 3)) AS invalid_classes,
            count(*) FILTER (user_id < 0) AS negative_user_ids,
            count(*) FILTER (name = '') AS empty_names,
            count(*) FILTER (trim(_name, ' ') <> _name) AS padded_names
        FROM records
    ) ON COLUMNS(*) INTO NAME item VALUE n
)
