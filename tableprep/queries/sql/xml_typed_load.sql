WITH cells AS (
    SELECT attribute, value, whole, time,
        CASE lower(trim(value, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS truth
    FROM xml_attributes JOIN xml_verdicts USING (source, item) JOIN readings ON text = value
    WHERE sound AND source = 'badge_xml_files'
), records AS (SELECT count(*) AS stored_rows FROM xml_records WHERE source = 'badge_xml_files')
SELECT attribute,
    CASE count(*) WHEN count(whole) THEN 'bigint' WHEN count(truth) THEN 'boolean'
        WHEN count(time) THEN 'timestamp' ELSE 'string' END AS stored_type,
    stored_rows, stored_rows - count(*) AS null_count,
    CASE stored_type WHEN 'bigint' THEN count(DISTINCT whole) WHEN 'boolean' THEN count(DISTINCT truth)
        WHEN 'timestamp' THEN count(DISTINCT time) ELSE count(DISTINCT value) END AS distinct_values,
    if(stored_type = 'bigint', min(whole), NULL) AS min_integer,
    if(stored_type = 'bigint', max(whole), NULL) AS max_integer,
    if(stored_type = 'timestamp', min(time), NULL) AS min_time,
    if(stored_type = 'timestamp', max(time), NULL) AS max_time,
    if(stored_type = 'boolean', count(*) FILTER (truth), NULL) AS true_count
FROM cells, records GROUP BY attribute, stored_rows
