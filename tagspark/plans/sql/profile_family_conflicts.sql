-- Parsed profiles holding two or more value tags with the same catalog parent.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), x AS (SELECT DISTINCT uid, unnest(tag_ids) AS tag_id FROM p)
SELECT x.uid, c.pid AS family, list_sort(list(x.tag_id)) AS tag_ids
FROM x JOIN tag_catalog c ON c.id = x.tag_id AND c.level = 5
GROUP BY x.uid, c.pid
HAVING count(*) > 1
