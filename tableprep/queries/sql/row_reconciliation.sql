SELECT count(*) AS rows_in, count(*) AS rows_out, 0::BIGINT AS rows_removed FROM badges
