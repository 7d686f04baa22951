-- Per buyer: payment code on most distinct orders (NULL a code of its own), ties to the smallest code, NULL last.
WITH cnt AS (
    SELECT memberid, paymentcode, count(DISTINCT id) AS n
    FROM shop_orders
    WHERE memberid IS NOT NULL
    GROUP BY memberid, paymentcode
), ranked AS (
    SELECT memberid, paymentcode, n,
           row_number() OVER (PARTITION BY memberid ORDER BY n DESC, paymentcode ASC NULLS LAST) AS rn
    FROM cnt
)
SELECT memberid AS uid, paymentcode, n AS orders FROM ranked WHERE rn = 1
