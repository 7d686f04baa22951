-- Each order line with the buyer of every order whose number equals its cordersn.
WITH o AS (SELECT DISTINCT id, ordersn, memberid FROM shop_orders)
SELECT g.id, g.cordersn, o.memberid, g.ogcolor, g.producttype, timezone('UTC', g.modified) AS modified
FROM order_goods g JOIN o ON o.ordersn = g.cordersn
