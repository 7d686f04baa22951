-- Audience (all 320, any 326/327, none 383): size, buyers, distinct orders and revenue.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
),
a AS (
    SELECT uid FROM p
    WHERE list_contains(tag_ids, 320)
      AND (list_contains(tag_ids, 326) OR list_contains(tag_ids, 327))
      AND NOT list_contains(tag_ids, 383)
), o AS (
    SELECT DISTINCT id, memberid, orderamount FROM shop_orders WHERE memberid IN (SELECT uid FROM a)
)
SELECT (SELECT count(*) FROM a) AS users,
       (SELECT count(DISTINCT memberid) FROM o) AS buyers,
       (SELECT count(*) FROM o) AS orders,
       (SELECT CAST(coalesce(sum(orderamount), 0) AS DECIMAL(22,2)) FROM o) AS revenue
