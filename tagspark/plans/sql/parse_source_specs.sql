-- Business-tag source rules as (tag_id, key, value) with the lower-cased inType per tag.
WITH lines AS (
    SELECT id AS tag_id, generate_subscripts(string_split(rule, chr(10)), 1) AS pos,
           unnest(string_split(rule, chr(10))) AS raw
    FROM tag_catalog WHERE level = 4 AND rule IS NOT NULL
), kv AS (
    SELECT tag_id, pos, regexp_replace(raw, '\r$', '') AS line FROM lines
), parts AS (
    SELECT tag_id, pos,
           trim(substr(line, 1, strpos(line, '=') - 1)) AS spec_key,
           trim(substr(line, strpos(line, '=') + 1)) AS spec_value
    FROM kv WHERE trim(line) <> '' AND strpos(line, '=') > 0
), last AS (
    SELECT tag_id, spec_key, arg_max(spec_value, pos) AS spec_value FROM parts GROUP BY tag_id, spec_key
)
SELECT l.tag_id, l.spec_key, l.spec_value,
       (SELECT lower(spec_value) FROM last i WHERE i.tag_id = l.tag_id AND i.spec_key = 'inType') AS in_type
FROM last l
