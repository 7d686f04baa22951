-- Per user with a counted change: tags gained and lost against the stored profile.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), c AS (
    SELECT user_id AS uid, seq, lower(trim(op)) AS op, tag_ids AS raw
    FROM profile_changes WHERE lower(trim(op)) IN ('put', 'delete')
), lc AS (
    SELECT uid, seq, op,
           CASE WHEN op = 'put' THEN list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(raw, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) ELSE []::BIGINT[] END AS tag_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY seq DESC) AS rn FROM c) WHERE rn = 1
),
d AS (
    SELECT lc.uid,
           list_sort(list_filter(lc.tag_ids, lambda x: NOT list_contains(coalesce(p.tag_ids, []::BIGINT[]), x))) AS added,
           list_sort(list_filter(coalesce(p.tag_ids, []::BIGINT[]), lambda x: NOT list_contains(lc.tag_ids, x))) AS removed
    FROM lc LEFT JOIN p ON p.uid = lc.uid
)
SELECT uid, added, removed FROM d WHERE len(added) > 0 OR len(removed) > 0
