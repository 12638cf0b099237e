SELECT id, user_id, _name AS name, date, badge_class, tag_based FROM awards
