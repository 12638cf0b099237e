SELECT line_id, _id, _userid, _name, _date, _class, _tagbased,
    CASE WHEN item IS NULL THEN line_text END AS corrupt_text
FROM badge_xml_lines
LEFT JOIN (SELECT * FROM xml_records WHERE source = 'badge_xml_lines') ON item = line_id
WHERE contains(line_text, '<row')
