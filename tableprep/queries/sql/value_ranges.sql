SELECT min(_date) AS min_date, max(_date) AS max_date,
    min(_userid) AS min_user_id, max(_userid) AS max_user_id
FROM badges
