SELECT name, count(*) AS n FROM awards WHERE user_id = -1 GROUP BY name
