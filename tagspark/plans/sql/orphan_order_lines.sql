-- Order lines whose cordersn is NULL or matches no order number.
SELECT g.id, g.cordersn, g.productid
FROM order_goods g
WHERE g.cordersn IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.ordersn = g.cordersn)
