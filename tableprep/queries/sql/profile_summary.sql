SELECT count(*) AS total_records,
    (SELECT count(*) FROM (SELECT DISTINCT _name FROM badges)) AS unique_names,
    (SELECT count(*) FROM (SELECT _id FROM badges GROUP BY _id HAVING count(*) > 1)) AS duplicate_ids,
    count(*) FILTER (invalid_class) AS invalid_classes,
    count(*) FILTER (null_date) AS null_dates,
    count(*) FILTER (null_user) AS null_user_ids,
    count(*) FILTER (negative_user) AS negative_user_ids,
    count(*) FILTER (padded_name) AS padded_names
FROM awards
