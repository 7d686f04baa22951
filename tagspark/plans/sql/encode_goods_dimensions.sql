-- Dimension ids of each order line's colour and product type, 0 when unknown.
SELECT g.id, coalesce(c.id, 0) AS color_id, coalesce(t.id, 0) AS type_id
FROM order_goods g
LEFT JOIN goods_colors c ON c.color_name = g.ogcolor
LEFT JOIN goods_types t ON t.product_name = g.producttype
