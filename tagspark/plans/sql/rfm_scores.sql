-- Per buyer with a recency: RFM scores 1-5 by the customer-value cut points.
WITH o AS (
    SELECT DISTINCT id, memberid, orderamount, finishtime
    FROM shop_orders WHERE memberid IS NOT NULL
), m AS (
    SELECT memberid AS uid,
           (DATE '2026-07-01' - DATE '1970-01-01') - floor(max(finishtime) / 86400.0) AS recency,
           count(*) AS frequency,
           sum(orderamount) AS monetary
    FROM o GROUP BY memberid
)
SELECT uid,
       CAST(5 - ((recency >= 4)::INT + (recency >= 7)::INT + (recency >= 10)::INT + (recency >= 16)::INT) AS INTEGER) AS r_score,
       CAST(1 + (frequency >= 50)::INT + (frequency >= 100)::INT + (frequency >= 150)::INT + (frequency >= 200)::INT AS INTEGER) AS f_score,
       CAST(1 + (monetary >= 10000)::INT + (monetary >= 50000)::INT + (monetary >= 100000)::INT + (monetary >= 200000)::INT AS INTEGER) AS m_score
FROM m WHERE recency IS NOT NULL
