WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, COLUMNS('^_(userid|name|class|tagbased)$')::VARCHAR
    FROM badges
), cells AS (
    UNPIVOT numbered ON COLUMNS(* EXCLUDE (place)) INTO NAME column_name VALUE value
), together AS (
    SELECT a.column_name AS determinant, b.column_name AS dependent, a.value AS given,
        b.value AS found, count(*) AS n
    FROM cells a JOIN cells b ON a.place = b.place AND a.column_name <> b.column_name GROUP BY ALL
), informed AS (
    SELECT determinant, dependent, sum(n)::BIGINT AS n, sum(n - usual)::BIGINT AS exceptions
    FROM (SELECT determinant, dependent, given, sum(n) AS n, max(n) AS usual FROM together GROUP BY ALL)
    GROUP BY ALL
), blind AS (
    SELECT determinant, dependent, (sum(n) - max(n))::BIGINT AS blind_exceptions
    FROM (SELECT determinant, dependent, found, sum(n) AS n FROM together GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM informed JOIN blind USING (determinant, dependent)
