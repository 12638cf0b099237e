SELECT count(*) AS row_count FROM badges
