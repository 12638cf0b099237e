WITH counts AS (SELECT date::DATE AS award_day, count(*) AS n FROM awards WHERE date IS NOT NULL GROUP BY 1),
calendar AS (
    SELECT award_day, coalesce(n, 0) AS n
    FROM (
        SELECT unnest(generate_series(min(award_day) - 56, max(award_day), INTERVAL 1 DAY))::DATE AS award_day
        FROM counts
    )
    LEFT JOIN counts USING (award_day)
),
baselines AS (
    SELECT *, median(n::DOUBLE) OVER (
        PARTITION BY dayofweek(award_day) ORDER BY award_day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM calendar
)
SELECT *, CASE WHEN n > 2 * baseline + 5 THEN 'spike' WHEN baseline > 2 * n + 5 THEN 'drop' END AS kind
FROM baselines WHERE kind IS NOT NULL
