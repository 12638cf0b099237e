-- The first run is stopped after half of the files, in the order of their ids as text.
SELECT item AS file_id, if(sound, 'loaded', 'rejected') AS status, coalesce(n, 0) AS stored_rows,
    if(row_number() OVER (ORDER BY item::VARCHAR) <= least(ceil(count(*) OVER () / 2), 10000), 1, 2) AS run
FROM xml_verdicts
LEFT JOIN (SELECT source, item, count(*) AS n FROM xml_records GROUP BY ALL) USING (source, item)
WHERE source = 'badge_xml_files'
