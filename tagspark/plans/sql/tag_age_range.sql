-- Members whose yyyyMMdd birthday lies in a closed birth-cohort range (children of 338).
WITH v AS (
    SELECT id AS uid, replace(birthday, '-', '') AS digits FROM members
), n AS (
    SELECT uid, CAST(digits AS BIGINT) AS value FROM v WHERE regexp_full_match(digits, '[0-9]{8}')
), r AS (
    SELECT id AS tag_id,
           CAST(split_part(rule, '-', 1) AS BIGINT) AS lo,
           CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
    FROM tag_catalog WHERE pid = 338
)
SELECT n.uid, r.tag_id FROM n JOIN r ON n.value BETWEEN r.lo AND r.hi
