-- Views that several queries share. XML is matched by patterns, which covers flat dumps of
-- row elements below a badges root; the parser's own tests cover the rest of XML.
WITH
dumps AS (
    SELECT 'new' AS dump, NULL::BIGINT AS message_id, NULL::TIMESTAMP AS received_at, * FROM badges
    UNION ALL SELECT 'prev', NULL, NULL, * FROM badges_prev
    UNION ALL SELECT 'feed', * FROM badge_feed
),
judged AS (
    SELECT *,
        _id AS id, _userid AS user_id, lower(trim(_name, ' ')) AS name, _date AS date,
        try_cast(_class AS INTEGER) AS badge_class, _tagbased AS tag_based,
        year(_date)::INTEGER AS badge_year,
        _date IS NULL AS null_date,
        _userid IS NULL AS null_user,
        _name IS NULL AS null_name,
        coalesce(_class NOT IN (1, 2, 3), false) AS invalid_class,
        coalesce(_userid < 0, false) AS negative_user,
        coalesce(trim(_name, ' ') = '', false) AS empty_name,
        coalesce(trim(_name, ' ') <> _name, false) AS padded_name,
        coalesce(lower(trim(_name, ' ')) IN ('nan', 'null', 'n/a', 'na', 'none', '-', ''), false)
            AS placeholder_name
    FROM dumps
),
awards AS (SELECT * FROM judged WHERE dump = 'new'),
earlier AS (SELECT * FROM judged WHERE dump = 'prev'),
messages AS (SELECT DISTINCT * FROM judged WHERE dump = 'feed'),
rule_cells AS (
    UNPIVOT judged
    ON null_date, null_user, null_name, invalid_class, negative_user, empty_name, padded_name,
        placeholder_name
    INTO NAME rule VALUE broken
),
version_periods AS (
    WITH stated AS (
        SELECT id, {id: id, user_id: user_id, name: name, date: date, badge_class: badge_class,
                tag_based: tag_based} AS version, message_id,
            CASE dump WHEN 'prev' THEN TIMESTAMP '2023-04-01' ELSE greatest(TIMESTAMP '2025-01-01',
                max(received_at) OVER (PARTITION BY id, dump ORDER BY message_id)) END AS moment,
            CASE dump WHEN 'prev' THEN 1 WHEN 'new' THEN 2
                ELSE 2 + dense_rank() OVER (PARTITION BY id, dump ORDER BY message_id) END AS step
        FROM judged WHERE id IS NOT NULL
    ), steps AS (
        SELECT id, step, moment, message_id FROM stated
        UNION SELECT id, 2, TIMESTAMP '2025-01-01', NULL FROM stated
    ), periods AS (
        SELECT id, version, min(step) AS first_step, max(step) AS last_step
        FROM (
            SELECT *, step - dense_rank() OVER (PARTITION BY id, version ORDER BY step) AS run FROM stated
        ) GROUP BY id, version, run
    )
    SELECT unnest(version), began.moment AS valid_from, ended.moment AS valid_to, began.message_id
    FROM periods
    JOIN steps began ON began.id = periods.id AND began.step = first_step
    LEFT JOIN steps ended ON ended.id = periods.id AND ended.step = last_step + 1
),
holdings AS (SELECT DISTINCT user_id, name FROM awards WHERE user_id >= 0 AND name IS NOT NULL),
grammar AS (
    SELECT attribute, '<row(?:' || attribute || ')*\s*(?:/>|>\s*</row\s*>)' AS element
    FROM (
        SELECT '\s+[A-Za-z_][\w.-]*\s*=\s*(?:"(?:[^"<&]|' || entity || ')*"|''(?:[^''<&]|'
            || entity || ')*'')' AS attribute
        FROM (SELECT '&(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);' AS entity)
    )
),
xml_items AS (
    SELECT 'badge_xml_files' AS source, file_id AS item, file_name,
        regexp_full_match(
            text, '\x{FEFF}?(?:<\?xml[^>]*\?>)?\s*<badges>(?:\s|' || element || ')*</badges>\s*'
        ) AS shaped,
        regexp_extract_all(text, element) AS elements
    FROM (SELECT *, regexp_replace(body, '<!--.*?-->', '', 'gs') AS text FROM badge_xml_files), grammar
    UNION ALL
    SELECT 'badge_xml_lines', line_id, file_name,
        regexp_full_match(line_text, '\s*' || element || '\s*'), [line_text]
    FROM badge_xml_lines, grammar WHERE contains(line_text, '<row')
),
xml_elements AS (
    SELECT source, item, file_name, generate_subscripts(elements, 1) AS place,
        regexp_extract_all(unnest(elements), '[\w.-]+\s*=\s*(?:"[^"]*"|''[^'']*'')') AS pairs
    FROM xml_items WHERE shaped
),
xml_attributes AS (
    SELECT source, item, place, regexp_extract(pair, '^[\w.-]+') AS attribute,
        coalesce(array_to_string(list_transform(
            regexp_extract_all(
                regexp_replace(regexp_extract(pair, '(?s)=\s*.(.*).$', 1), '\r\n|[\t\r\n]', ' ', 'g'),
                '&[^;]+;|[^&]+'
            ),
            lambda token: CASE
                WHEN token = '&amp;' THEN '&' WHEN token = '&lt;' THEN '<'
                WHEN token = '&gt;' THEN '>' WHEN token = '&quot;' THEN '"'
                WHEN token = '&apos;' THEN ''''
                WHEN token LIKE '&#x%' THEN chr(('0' || token[3:-2])::INTEGER)
                WHEN token LIKE '&#%' THEN chr(token[3:-2]::INTEGER)
                ELSE token END
        ), ''), '') AS value
    FROM (SELECT source, item, place, unnest(pairs) AS pair FROM xml_elements)
),
xml_verdicts AS (
    SELECT source, item, file_name, shaped AND (source, item) NOT IN (
        SELECT (source, item) FROM xml_attributes GROUP BY source, item, place, attribute
        HAVING count(*) > 1
    ) AS sound
    FROM xml_items
),
xml_records AS (
    SELECT source, item, file_name,
        max(value) FILTER (attribute = 'Id') AS _id,
        max(value) FILTER (attribute = 'UserId') AS _userid,
        max(value) FILTER (attribute = 'Name') AS _name,
        max(value) FILTER (attribute = 'Date') AS _date,
        max(value) FILTER (attribute = 'Class') AS _class,
        max(value) FILTER (attribute = 'TagBased') AS _tagbased
    FROM xml_elements
    SEMI JOIN (SELECT * FROM xml_verdicts WHERE sound) USING (source, item)
    LEFT JOIN xml_attributes USING (source, item, place)
    GROUP BY source, item, file_name, place
),
text_records AS (
    SELECT * FROM xml_records UNION ALL SELECT 'badges_text', NULL, NULL, * FROM badges_text
),
readings AS (
    SELECT text,
        CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS whole,
        CASE WHEN lower(bare) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(bare) IN ('false', 'f', 'no', 'n', '0') THEN false END AS flag,
        CASE WHEN bare NOT LIKE '0000%' AND regexp_full_match(bare,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
            THEN try_cast(regexp_extract(bare, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
                - to_minutes(CASE WHEN regexp_matches(bare, '[+-]\d\d:\d\d$')
                    THEN (bare[-6] || '1')::INTEGER * (60 * bare[-5:-4]::INTEGER + bare[-2:]::INTEGER)
                    ELSE 0 END)
        END AS time
    FROM (
        SELECT DISTINCT text, trim(text, ' ') AS bare FROM (
            SELECT unnest([_id, _userid, _date, _class, _tagbased]) AS text FROM badges_text
            UNION ALL SELECT value FROM xml_attributes
        )
    )
),
text_awards AS (
    SELECT r.*, i.whole AS id, u.whole AS user_id, lower(trim(_name, ' ')) AS name, d.time AS date,
        c.whole AS wide_class, try_cast(c.whole AS INTEGER) AS badge_class, t.flag AS tag_based,
        year(d.time)::INTEGER AS badge_year,
        list_filter([
            CASE WHEN _id IS NOT NULL AND i.whole IS NULL THEN '_id' END,
            CASE WHEN _userid IS NOT NULL AND u.whole IS NULL THEN '_userid' END,
            CASE WHEN _date IS NOT NULL AND d.time IS NULL THEN '_date' END,
            CASE WHEN _class IS NOT NULL AND try_cast(c.whole AS INTEGER) IS NULL THEN '_class' END,
            CASE WHEN _tagbased IS NOT NULL AND t.flag IS NULL THEN '_tagbased' END
        ], lambda failure: failure IS NOT NULL) AS failed
    FROM text_records r
    LEFT JOIN readings i ON i.text = _id
    LEFT JOIN readings u ON u.text = _userid
    LEFT JOIN readings d ON d.text = _date
    LEFT JOIN readings c ON c.text = _class
    LEFT JOIN readings t ON t.text = _tagbased
)
