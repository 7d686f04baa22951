-- Users per (gender tag, birth-cohort tag) held together.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), x AS (SELECT DISTINCT uid, unnest(tag_ids) AS tag_id FROM p),
a AS (SELECT x.uid, x.tag_id FROM x JOIN tag_catalog c ON c.id = x.tag_id AND c.pid = 318),
b AS (SELECT x.uid, x.tag_id FROM x JOIN tag_catalog c ON c.id = x.tag_id AND c.pid = 338)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(DISTINCT a.uid) AS users
FROM a JOIN b ON a.uid = b.uid
GROUP BY a.tag_id, b.tag_id
