-- Buyers per consume-cycle band (children of 347), empty bands with 0.
WITH last AS (
    SELECT memberid AS uid, max(finishtime) AS mx
    FROM shop_orders
    WHERE memberid IS NOT NULL
    GROUP BY memberid
), d AS (
    SELECT uid, (DATE '2026-07-01' - DATE '1970-01-01') - floor(mx / 86400.0) AS days
    FROM last WHERE mx IS NOT NULL
), bands AS (
    SELECT id AS tag_id, name,
           CAST(split_part(rule, '-', 1) AS BIGINT) AS lo,
           CAST(split_part(rule, '-', 2) AS BIGINT) AS hi
    FROM tag_catalog WHERE pid = 347
), tagged AS (
    SELECT DISTINCT d.uid, b.tag_id FROM d JOIN bands b ON d.days BETWEEN b.lo AND b.hi
)
SELECT b.tag_id, b.name, count(DISTINCT t.uid) AS users
FROM bands b LEFT JOIN tagged t ON t.tag_id = b.tag_id
GROUP BY b.tag_id, b.name
