SELECT file_id, min(file_id) OVER alike AS original_id, count(*) OVER alike AS copies,
    strlen(body) AS bytes
FROM badge_xml_files WINDOW alike AS (PARTITION BY body) QUALIFY file_id > original_id
