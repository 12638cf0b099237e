SELECT 'null_date' AS rule, count(*) FILTER (null_date) AS violations FROM awards
UNION ALL SELECT 'null_user', count(*) FILTER (null_user) FROM awards
UNION ALL SELECT 'null_name', count(*) FILTER (null_name) FROM awards
