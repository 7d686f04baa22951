-- Parsed profiles except those of blacklisted members.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
)
SELECT uid, tag_ids FROM p
WHERE uid NOT IN (SELECT id FROM members WHERE is_blacklist = 1)
