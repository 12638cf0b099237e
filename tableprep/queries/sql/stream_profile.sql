SELECT received_at::DATE AS received_day, rule, count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (broken) AS violations
FROM rule_cells WHERE dump = 'feed' GROUP BY received_day, rule
