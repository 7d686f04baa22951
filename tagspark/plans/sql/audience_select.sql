-- Users holding 320, at least one of 326 or 327, and not 383.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
)
SELECT uid FROM p
WHERE list_contains(tag_ids, 320)
  AND (list_contains(tag_ids, 326) OR list_contains(tag_ids, 327))
  AND NOT list_contains(tag_ids, 383)
