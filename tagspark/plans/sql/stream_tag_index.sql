-- Postings after the last put/delete per user (highest seq) replaces the user's postings.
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
after AS (
    SELECT uid, tag_ids FROM p WHERE uid NOT IN (SELECT uid FROM lc)
    UNION ALL
    SELECT uid, tag_ids FROM lc WHERE op = 'put'
)
SELECT DISTINCT unnest(tag_ids) AS tag_id, uid FROM after
