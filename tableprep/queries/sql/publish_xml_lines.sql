SELECT 'stored' AS destination, badge_year, count(*) AS n, count(DISTINCT user_id) AS users,
    count(DISTINCT name) AS names, min(date) AS first_date, max(date) AS last_date
FROM text_awards WHERE source = 'badge_xml_lines' GROUP BY badge_year
UNION ALL
SELECT 'quarantine', NULL, count(*), NULL, NULL, NULL, NULL
FROM xml_verdicts WHERE source = 'badge_xml_lines' AND NOT sound
