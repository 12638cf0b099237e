SELECT id, user_id, name, date, badge_class, tag_based, badge_year,
    coalesce(array_to_string(failed, ','), '') AS failed_columns
FROM text_awards WHERE source = 'badges_text'
