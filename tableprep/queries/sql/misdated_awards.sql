WITH pairs AS (
    SELECT _id AS id, _date AS date, count(*) AS n FROM badges
    WHERE _id IS NOT NULL AND _date IS NOT NULL GROUP BY ALL
), neighbours AS (
    SELECT *, lag(date) OVER by_id AS previous_date, lead(date) OVER by_id AS next_date
    FROM pairs WINDOW by_id AS (ORDER BY id, date)
)
SELECT *, CASE
    WHEN previous_date::DATE - date::DATE > 7 AND next_date::DATE - date::DATE > 7 THEN 'backdated'
    WHEN date::DATE - previous_date::DATE > 7 AND date::DATE - next_date::DATE > 7 THEN 'postdated'
END AS kind
FROM neighbours WHERE kind IS NOT NULL
