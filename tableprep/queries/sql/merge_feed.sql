SELECT id, user_id, name, date, badge_class, tag_based, badge_year, message_id
FROM awards ANTI JOIN messages USING (id)
UNION ALL
SELECT id, user_id, name, date, badge_class, tag_based, badge_year, message_id
FROM messages WHERE id IS NOT NULL QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
