WITH spellings AS (
    SELECT _name AS spelling, trim(BOTH ' ' FROM _name) AS trimmed, count(*) AS n
    FROM badges GROUP BY ALL
), found AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(spelling, '[\p{Cc}\p{Cf}\p{Z}]'))) AS hidden
    FROM spellings
)
SELECT printf('U+%04X', unicode(hidden)) AS code_point, count(*) AS spellings, sum(n)::BIGINT AS n,
    sum(if(starts_with(trimmed, hidden) OR ends_with(trimmed, hidden), n, 0))::BIGINT AS outer_rows,
    first(spelling ORDER BY found.n DESC, spelling) AS example
FROM found WHERE hidden <> ' ' GROUP BY hidden
