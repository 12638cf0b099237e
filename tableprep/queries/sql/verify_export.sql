SELECT badge_year, count(*) FILTER (dump = 'new') AS expected_rows,
    count(*) FILTER (dump = 'prev') AS actual_rows, expected_rows = actual_rows AS matches
FROM judged WHERE dump <> 'feed' GROUP BY badge_year
