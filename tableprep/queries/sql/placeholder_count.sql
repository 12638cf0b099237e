SELECT 'placeholder_name' AS rule, count(*) FILTER (placeholder_name) AS violations FROM awards
