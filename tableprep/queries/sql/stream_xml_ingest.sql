SELECT lines.file_name, count(*) AS total_lines,
    count(*) FILTER (NOT contains(line_text, '<row')) AS skipped,
    count(*) FILTER (contains(line_text, '<row') AND item IS NULL) AS quarantined,
    count(item) AS stored, count(DISTINCT lower(trim(_name, ' '))) AS names
FROM badge_xml_lines lines
LEFT JOIN (SELECT * FROM xml_records WHERE source = 'badge_xml_lines') ON item = line_id
GROUP BY lines.file_name
