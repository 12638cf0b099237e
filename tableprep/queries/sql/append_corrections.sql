SELECT id, user_id, name, date, badge_class, tag_based, badge_year, message_id
FROM (FROM awards UNION ALL FROM messages WHERE id IS NOT NULL)
QUALIFY message_id IS NOT DISTINCT FROM max(message_id) OVER (PARTITION BY id)
