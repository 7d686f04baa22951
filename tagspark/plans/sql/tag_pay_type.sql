-- Per buyer: the pay-type tag (children of 356) whose rule equals the most used payment code.
WITH cnt AS (
    SELECT memberid, paymentcode, count(DISTINCT id) AS n
    FROM shop_orders
    WHERE memberid IS NOT NULL
    GROUP BY memberid, paymentcode
), ranked AS (
    SELECT memberid, paymentcode,
           row_number() OVER (PARTITION BY memberid ORDER BY n DESC, paymentcode ASC NULLS LAST) AS rn
    FROM cnt
)
SELECT r.memberid AS uid, c.id AS tag_id
FROM ranked r JOIN tag_catalog c ON c.pid = 356 AND c.rule = r.paymentcode
WHERE r.rn = 1
