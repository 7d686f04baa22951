-- Catalog problems: orphaned value tags, duplicate or overlapping sibling rules, business tags without inType.
WITH leaves AS (
    SELECT id, pid, rule FROM tag_catalog WHERE level = 5
), ranges AS (
    SELECT id, pid,
           CAST(regexp_extract(trim(rule), '^([+-]?[0-9]+)-([+-]?[0-9]+)$', 1) AS BIGINT) AS lo,
           CAST(regexp_extract(trim(rule), '^([+-]?[0-9]+)-([+-]?[0-9]+)$', 2) AS BIGINT) AS hi
    FROM leaves WHERE regexp_full_match(trim(rule), '[+-]?[0-9]+-[+-]?[0-9]+')
), spec_lines AS (
    SELECT id, trim(regexp_replace(line, '\r$', '')) AS line
    FROM (SELECT id, unnest(string_split(rule, chr(10))) AS line FROM tag_catalog WHERE level = 4 AND rule IS NOT NULL)
)
SELECT id AS tag_id, 'orphan' AS problem FROM leaves
WHERE pid NOT IN (SELECT id FROM tag_catalog WHERE level = 4)
UNION
SELECT a.id, 'duplicate_rule' FROM leaves a JOIN leaves b ON a.pid = b.pid AND a.rule = b.rule AND a.id <> b.id
UNION
SELECT a.id, 'overlap' FROM ranges a JOIN ranges b ON a.pid = b.pid AND a.id <> b.id AND a.lo <= b.hi AND b.lo <= a.hi
UNION
SELECT id, 'no_source' FROM tag_catalog WHERE level = 4 AND id NOT IN (
    SELECT id FROM spec_lines WHERE position('=' IN line) > 0 AND trim(split_part(line, '=', 1)) = 'inType'
)
