SELECT badge_year, rule, count(*) AS year_rows, count(*) FILTER (broken) AS violations,
    100 * violations / year_rows AS pct
FROM rule_cells WHERE dump = 'new' GROUP BY badge_year, rule
