-- Users per pair of level-5 catalog tags (tag_a < tag_b) held together.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), x AS (
    SELECT DISTINCT uid, tag_id FROM (SELECT uid, unnest(tag_ids) AS tag_id FROM p)
    WHERE tag_id IN (SELECT id FROM tag_catalog WHERE level = 5)
)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(DISTINCT a.uid) AS users
FROM x a JOIN x b ON a.uid = b.uid AND a.tag_id < b.tag_id
GROUP BY a.tag_id, b.tag_id
