SELECT m.message_id, m.id, h.user_id, h.name, h.date, h.badge_class, h.tag_based, h.valid_from
FROM messages m LEFT JOIN version_periods h ON h.id = m.id AND h.valid_from < m.received_at
    AND coalesce(h.valid_to, TIMESTAMP 'infinity') >= m.received_at
WHERE m.id IS NOT NULL
