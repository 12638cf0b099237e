SELECT attribute, count(DISTINCT item) AS files, count(*) AS n, count(whole) AS integers,
    count(*) FILTER (lower(trim(value, ' ')) IN ('true', 'false')) AS booleans, count(time) AS times,
    CASE n WHEN integers THEN 'bigint' WHEN booleans THEN 'boolean' WHEN times THEN 'timestamp'
        ELSE 'string' END AS inferred_type
FROM xml_attributes JOIN xml_verdicts USING (source, item) JOIN readings ON text = value
WHERE sound AND source = 'badge_xml_files' GROUP BY attribute
