-- Per buyer: recency days, distinct orders and their amount total.
WITH o AS (
    SELECT DISTINCT id, memberid, orderamount, finishtime
    FROM shop_orders WHERE memberid IS NOT NULL
)
SELECT memberid AS uid,
       CAST((DATE '2026-07-01' - DATE '1970-01-01') - floor(max(finishtime) / 86400.0) AS INTEGER) AS recency,
       count(*) AS frequency,
       CAST(sum(orderamount) AS DECIMAL(22,2)) AS monetary
FROM o GROUP BY memberid
