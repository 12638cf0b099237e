SELECT count(*) AS duplicate_keys FROM (SELECT _id FROM badges GROUP BY _id HAVING count(*) > 1)
