SELECT item AS file_id,
    CASE WHEN NOT sound THEN 'ill_formed' WHEN bad > 0 THEN 'unconvertible' ELSE 'loaded' END AS status,
    CASE WHEN sound THEN coalesce(n, 0) END AS records,
    CASE WHEN sound THEN coalesce(bad, 0) END AS bad_values,
    CASE WHEN bad = 0 THEN n ELSE 0 END AS stored_rows
FROM xml_verdicts LEFT JOIN (
    SELECT source, item, count(*) AS n, sum(len(failed))::BIGINT AS bad FROM text_awards GROUP BY ALL
) USING (source, item)
WHERE source = 'badge_xml_files'
