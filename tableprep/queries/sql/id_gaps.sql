SELECT (id + 1)::BIGINT AS first_missing, (following - 1)::BIGINT AS last_missing,
    (following - id - 1)::DECIMAL(20, 0) AS missing
FROM (
    SELECT id, lead(id) OVER (ORDER BY id) AS following
    FROM (SELECT DISTINCT _id::HUGEINT AS id FROM badges WHERE _id IS NOT NULL)
)
WHERE following > id + 1
