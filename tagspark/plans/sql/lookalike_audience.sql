-- Users outside the audience (320, one of 326 or 327, not 383), scored by their tags' weights.
WITH p AS (
    SELECT user_id AS uid,
           list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL)) AS tag_ids
    FROM tag_profiles
), u AS (
    SELECT *, list_contains(tag_ids, 383) AS barred,
           list_contains(tag_ids, 320) AND (list_contains(tag_ids, 326) OR list_contains(tag_ids, 327)) AND NOT list_contains(tag_ids, 383) AS seed
    FROM p
), t AS (SELECT uid, seed, barred, unnest(tag_ids) AS tag FROM u),
totals AS (SELECT count(*) AS n, count(*) FILTER (seed) AS s FROM u),
w AS (
    SELECT tag, ((count(*) FILTER (seed) + 1) / (any_value(s) + 2)) / ((count(*) + 1) / (any_value(n) + 2)) AS weight
    FROM t, totals GROUP BY tag
)
SELECT uid, product(weight) AS score
FROM t JOIN w USING (tag), totals
WHERE NOT seed AND NOT barred AND s > 0
GROUP BY uid
