-- Users per level-5 catalog tag (0 when unused).
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), x AS (SELECT DISTINCT uid, unnest(tag_ids) AS tag_id FROM p)
SELECT c.id AS tag_id, c.name, c.pid, count(x.uid) AS users
FROM tag_catalog c LEFT JOIN x ON x.tag_id = c.id
WHERE c.level = 5
GROUP BY c.id, c.name, c.pid
