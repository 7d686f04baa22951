-- Per user id of any table: tags, purchase, price and visit figures.
WITH tags AS (
    WITH p AS (
        SELECT user_id AS uid,
               list_sort(list_distinct(list_filter(
                   list_transform(string_split(coalesce(tag_ids, ''), ','),
                       lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
                   lambda x: x IS NOT NULL))) AS tag_ids
        FROM tag_profiles
    )
    SELECT uid, tag_ids FROM p
),
rfm AS (
    WITH o AS (
        SELECT DISTINCT id, memberid, orderamount, finishtime
        FROM shop_orders WHERE memberid IS NOT NULL
    )
    SELECT memberid AS uid,
           CAST((DATE '2026-07-01' - DATE '1970-01-01') - floor(max(finishtime) / 86400.0) AS INTEGER) AS recency,
           count(*) AS frequency,
           CAST(sum(orderamount) AS DECIMAL(22,2)) AS monetary
    FROM o GROUP BY memberid
),
price AS (
    WITH o AS (
        SELECT DISTINCT id, memberid, orderamount, coalesce(couponcodevalue, 0) AS coupon
        FROM shop_orders WHERE memberid IS NOT NULL
    ), a AS (
        SELECT memberid AS uid,
               count(*) AS ton,
               count(*) FILTER (WHERE coupon <> 0) AS tdon,
               sum(coupon) AS tda,
               sum(orderamount + coupon) AS tra
        FROM o GROUP BY memberid
    )
    SELECT uid, ton, tdon,
           CAST(tda AS DECIMAL(20,2)) AS tda,
           CAST(tra AS DECIMAL(23,2)) AS tra,
           CASE WHEN tdon = 0 OR tra = 0 THEN 1e-12
                ELSE tdon::DOUBLE / ton + tda::DOUBLE / tra::DOUBLE + (tda::DOUBLE / tdon) / (tra::DOUBLE / ton)
           END AS psm
    FROM a
),
rfe AS (
    WITH l AS (
        SELECT DISTINCT id, global_user_id, loc_url, log_time
        FROM access_logs WHERE global_user_id IS NOT NULL
    )
    SELECT global_user_id AS uid,
           CAST((DATE '2026-07-01' - DATE '1970-01-01') - floor(epoch(max(log_time)) / 86400.0) AS INTEGER) AS recency,
           count(loc_url) AS frequency,
           count(DISTINCT loc_url) AS engagements
    FROM l GROUP BY global_user_id
),
ratings AS (
    WITH l AS (
        SELECT DISTINCT id, global_user_id AS uid, loc_url,
               strpos(loc_url, '/product/') AS p, strpos(loc_url, '.html') AS h
        FROM access_logs
        WHERE global_user_id IS NOT NULL AND loc_url IS NOT NULL
    ), c AS (
        SELECT id, uid, CASE WHEN p > 0 AND h >= p + 9 THEN substr(loc_url, p + 9, h - p - 9) END AS cand
        FROM l
    ), v AS (
        SELECT id, uid, TRY_CAST(cand AS INTEGER) AS item_id
        FROM c WHERE regexp_full_match(cand, '[+-]?[0-9]+') AND TRY_CAST(cand AS INTEGER) IS NOT NULL
    )
    SELECT uid, item_id, CAST(count(DISTINCT id) AS DOUBLE) AS rating FROM v GROUP BY uid, item_id
), top AS (
    SELECT uid, item_id, row_number() OVER (PARTITION BY uid ORDER BY rating DESC, item_id) AS place FROM ratings
), users AS (
    SELECT id AS uid FROM members UNION SELECT memberid FROM shop_orders UNION SELECT global_user_id FROM access_logs
    UNION SELECT user_id FROM tag_profiles
)
SELECT u.uid, u.uid IN (SELECT id FROM members) AS is_member, coalesce(t.tag_ids, []::BIGINT[]) AS tag_ids,
       f.recency AS order_recency, coalesce(f.frequency, 0) AS orders, coalesce(f.monetary, 0)::DECIMAL(22,2) AS revenue, p.psm,
       e.recency AS visit_recency, coalesce(e.frequency, 0) AS page_views, coalesce(e.engagements, 0) AS pages, top.item_id AS top_item
FROM users u LEFT JOIN tags t USING (uid) LEFT JOIN rfm f USING (uid) LEFT JOIN price p USING (uid) LEFT JOIN rfe e USING (uid)
     LEFT JOIN top ON top.uid = u.uid AND top.place = 1
WHERE u.uid IS NOT NULL
