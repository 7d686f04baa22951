-- Per buyer: discount counts and totals and the price-sensitivity score.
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
