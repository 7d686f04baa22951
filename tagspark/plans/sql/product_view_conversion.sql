-- Viewers of each product page, and what they ordered of it within 168 hours of a view.
WITH l AS (
    SELECT DISTINCT id, global_user_id AS uid, log_time, loc_url,
           strpos(loc_url, '/product/') AS p, strpos(loc_url, '.html') AS h
    FROM access_logs
    WHERE global_user_id IS NOT NULL AND loc_url IS NOT NULL
), c AS (
    SELECT uid, log_time, CASE WHEN p > 0 AND h >= p + 9 THEN substr(loc_url, p + 9, h - p - 9) END AS cand FROM l
), v AS (
    SELECT uid, log_time, TRY_CAST(cand AS INTEGER) AS item_id
    FROM c WHERE regexp_full_match(cand, '[+-]?[0-9]+') AND TRY_CAST(cand AS INTEGER) IS NOT NULL
), bought AS (
    SELECT g.id, o.id AS order_id, o.memberid AS uid, g.productid AS item_id, g.number, g.price, o.addtime
    FROM order_goods g JOIN (SELECT DISTINCT id, ordersn, memberid, addtime FROM shop_orders) o ON g.cordersn = o.ordersn
), followed AS (
    SELECT * FROM bought b WHERE EXISTS (
        SELECT 1 FROM v WHERE v.uid = b.uid AND v.item_id = b.item_id
          AND v.log_time <= b.addtime AND v.log_time >= b.addtime - INTERVAL 168 HOURS)
), sold AS (
    SELECT item_id, count(DISTINCT uid) AS buyers, sum(number) AS units, sum(price * number) AS revenue FROM followed GROUP BY item_id
)
SELECT v.item_id, count(DISTINCT v.uid) AS viewers, coalesce(any_value(s.buyers), 0) AS buyers,
       CAST(coalesce(any_value(s.units), 0) AS BIGINT) AS units, CAST(coalesce(any_value(s.revenue), 0) AS DECIMAL(33, 2)) AS revenue
FROM v LEFT JOIN sold s USING (item_id)
GROUP BY v.item_id
