WITH held AS (SELECT *, count(*) OVER (PARTITION BY name) AS holders FROM holdings),
everyone AS (SELECT count(DISTINCT user_id) AS users FROM holdings)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS both_users, a.holders AS users_a,
    b.holders AS users_b, count(*) * users / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.user_id = b.user_id AND a.name < b.name, everyone
GROUP BY a.name, b.name, a.holders, b.holders, users
HAVING count(*) >= 5 AND 1000 * count(*) >= users
