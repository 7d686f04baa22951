-- Dimension ids re-indexed as 0-based positions among each feature's distinct values.
WITH e AS (
    SELECT g.id, coalesce(c.id, 0) AS color_id, coalesce(t.id, 0) AS type_id
    FROM order_goods g
    LEFT JOIN goods_colors c ON c.color_name = g.ogcolor
    LEFT JOIN goods_types t ON t.product_name = g.producttype
), ci AS (
    SELECT color_id, CAST(row_number() OVER (ORDER BY color_id) - 1 AS INTEGER) AS color_index
    FROM (SELECT DISTINCT color_id FROM e)
), ti AS (
    SELECT type_id, CAST(row_number() OVER (ORDER BY type_id) - 1 AS INTEGER) AS type_index
    FROM (SELECT DISTINCT type_id FROM e)
)
SELECT e.id, ci.color_index, ti.type_index
FROM e JOIN ci USING (color_id) JOIN ti USING (type_id)
