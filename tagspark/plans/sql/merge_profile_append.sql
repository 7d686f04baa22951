-- Gender tags added to the parsed profiles; nothing removed.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
),
assigned AS (
    SELECT m.id AS uid, c.id AS tag_id
    FROM members m JOIN tag_catalog c ON c.pid = 318 AND m.gender = c.rule
), merged AS (
    SELECT uid, unnest(tag_ids) AS tag_id FROM p UNION SELECT uid, tag_id FROM assigned
), users AS (
    SELECT uid FROM p UNION SELECT uid FROM assigned
)
SELECT u.uid,
       coalesce(list_sort(list(DISTINCT m.tag_id) FILTER (WHERE m.tag_id IS NOT NULL)), []::BIGINT[]) AS tag_ids
FROM users u LEFT JOIN merged m ON m.uid = u.uid
GROUP BY u.uid
