-- Audience users per birth-cohort tag (children of 338), 0 when none.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
),
a AS (
    SELECT uid, tag_ids FROM p
    WHERE list_contains(tag_ids, 320)
      AND (list_contains(tag_ids, 326) OR list_contains(tag_ids, 327))
      AND NOT list_contains(tag_ids, 383)
)
SELECT c.id AS tag_id, count(a.uid) AS users
FROM tag_catalog c LEFT JOIN a ON list_contains(a.tag_ids, c.id)
WHERE c.pid = 338
GROUP BY c.id
