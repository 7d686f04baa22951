-- Tagged buyers, their distinct orders and revenue per consume-cycle band (0 when empty).
WITH last AS (
    SELECT memberid AS uid, max(finishtime) AS mx FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid
), bands AS (
    SELECT id AS tag_id, CAST(split_part(rule, '-', 1) AS BIGINT) AS lo, CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
    FROM tag_catalog WHERE pid = 347
), tagged AS (
    SELECT l.uid, b.tag_id FROM last l JOIN bands b
      ON (DATE '2026-07-01' - DATE '1970-01-01') - floor(l.mx / 86400.0) BETWEEN b.lo AND b.hi
    WHERE l.mx IS NOT NULL
), o AS (
    SELECT DISTINCT id, memberid, orderamount FROM shop_orders WHERE memberid IS NOT NULL
)
SELECT b.tag_id,
       count(DISTINCT t.uid) AS buyers,
       count(DISTINCT o.id) AS orders,
       CAST(coalesce(sum(o.orderamount), 0) AS DECIMAL(22,2)) AS revenue
FROM bands b
LEFT JOIN tagged t ON t.tag_id = b.tag_id
LEFT JOIN o ON o.memberid = t.uid
GROUP BY b.tag_id
