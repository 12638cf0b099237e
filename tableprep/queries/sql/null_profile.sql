SELECT column_name, null_count,
    ((2000000 * null_count + total) // (2 * greatest(total, 1))) / 10000 AS null_pct
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM badges)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
), (SELECT count(*) AS total FROM badges)
