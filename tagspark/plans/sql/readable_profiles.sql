-- Each parsed profile with its catalog tag names in tag id order, joined by '; '.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), x AS (
    SELECT uid, unnest(tag_ids) AS tag_id FROM p
), named AS (
    SELECT x.uid, string_agg(c.name, '; ' ORDER BY x.tag_id) AS tag_names
    FROM x JOIN tag_catalog c ON c.id = x.tag_id
    GROUP BY x.uid
)
SELECT p.uid, coalesce(named.tag_names, '') AS tag_names
FROM p LEFT JOIN named ON named.uid = p.uid
