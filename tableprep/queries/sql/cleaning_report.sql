SELECT 'rows' AS section, 'in' AS item, count(*) AS n FROM badges
UNION ALL SELECT 'rows', 'out', count(*) FROM awards
UNION ALL SELECT 'rows', 'removed', 0
UNION ALL SELECT 'checks', 'placeholder_names', count(*) FILTER (placeholder_name) FROM awards
UNION ALL SELECT 'checks', 'system_user_rows', count(*) FILTER (user_id = -1) FROM awards
UNION ALL SELECT 'year', coalesce(badge_year::VARCHAR, 'null'), count(*) FROM awards GROUP BY badge_year
