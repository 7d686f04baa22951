-- RFM metrics min-max scaled to [0, 1] over buyers with a recency (0.5 when constant).
WITH o AS (
    SELECT DISTINCT id, memberid, orderamount, finishtime FROM shop_orders WHERE memberid IS NOT NULL
), m AS (
    SELECT memberid AS uid,
           (DATE '2026-07-01' - DATE '1970-01-01') - floor(max(finishtime) / 86400.0) AS recency,
           count(*) AS frequency, sum(orderamount)::DOUBLE AS monetary
    FROM o GROUP BY memberid
), f AS (SELECT * FROM m WHERE recency IS NOT NULL),
b AS (
    SELECT min(recency) r0, max(recency) r1, min(frequency) f0, max(frequency) f1, min(monetary) m0, max(monetary) m1 FROM f
)
SELECT uid,
       CASE WHEN r1 = r0 THEN 0.5 ELSE (recency - r0)::DOUBLE / (r1 - r0) END AS recency_s,
       CASE WHEN f1 = f0 THEN 0.5 ELSE (frequency - f0)::DOUBLE / (f1 - f0) END AS frequency_s,
       CASE WHEN m1 = m0 THEN 0.5 ELSE (monetary - m0) / (m1 - m0) END AS monetary_s
FROM f, b
