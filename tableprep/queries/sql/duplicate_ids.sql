SELECT _id AS id, count(*) AS n FROM badges GROUP BY _id HAVING count(*) > 1
