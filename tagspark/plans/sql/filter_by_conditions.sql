-- Orders with orderstatus = 5, orderamount >= 500 and paymentcode <> 'card' (NULL fails).
SELECT id, ordersn, memberid, orderamount, paymentcode
FROM shop_orders
WHERE orderstatus = 5 AND orderamount >= 500 AND paymentcode <> 'card'
