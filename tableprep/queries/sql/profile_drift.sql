WITH counts AS (
    SELECT column_name, count(*) FILTER (dump = 'prev') AS before, count(*) FILTER (dump = 'new') AS after
    FROM (
        SELECT dump, unnest(['name', 'class', 'tag_based', 'year']) AS column_name,
            unnest([name, _class::VARCHAR, tag_based::VARCHAR, badge_year::VARCHAR]) AS value
        FROM judged WHERE dump <> 'feed'
    )
    GROUP BY column_name, value
)
SELECT column_name, count(*) FILTER (before > 0) AS prev_values, count(*) FILTER (after > 0) AS new_values,
    count(*) FILTER (before = 0) AS appeared, count(*) FILTER (after = 0) AS vanished,
    coalesce(sum(abs(before / (SELECT greatest(count(*), 1) FROM badges_prev)
        - after / (SELECT greatest(count(*), 1) FROM badges))), 0) / 2 AS distance
FROM (SELECT unnest(['name', 'class', 'tag_based', 'year']) AS column_name)
LEFT JOIN counts USING (column_name) GROUP BY column_name
