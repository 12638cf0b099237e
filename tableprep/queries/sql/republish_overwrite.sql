SELECT badge_year, count(*) FILTER (dump = 'prev') AS rows_before,
    count(*) FILTER (dump = 'new') AS rows_after,
    count(DISTINCT name) FILTER (dump = 'new') AS names_after
FROM judged WHERE dump <> 'feed' GROUP BY badge_year
