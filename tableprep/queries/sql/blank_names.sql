SELECT 'empty_name' AS rule, count(*) FILTER (empty_name) AS violations FROM awards
