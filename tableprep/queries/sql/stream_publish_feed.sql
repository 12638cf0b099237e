SELECT message_id, id, user_id, name, date, badge_class, tag_based, badge_year FROM messages
