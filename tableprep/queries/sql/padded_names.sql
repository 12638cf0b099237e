SELECT 'padded_name' AS rule, count(*) FILTER (padded_name) AS violations FROM awards
