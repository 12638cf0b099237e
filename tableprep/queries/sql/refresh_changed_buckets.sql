SELECT badge_year, ((id // 16777216 % 4096 + 4096) % 4096)::INTEGER AS bucket,
    CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(after) = 0 THEN 'removed'
        WHEN bool_and(before = after) THEN 'kept' ELSE 'replaced' END AS action,
    sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after
FROM (
    SELECT badge_year, id, count(*) FILTER (dump = 'prev') AS before, count(*) FILTER (dump = 'new') AS after
    FROM judged WHERE dump <> 'feed'
    GROUP BY id, user_id, name, date, badge_class, tag_based, badge_year
)
GROUP BY badge_year, bucket
