-- Weak label per order line: 1 for the listed colours or product types.
SELECT id,
       CASE WHEN ogcolor IN ('cherry pink', 'white', 'champagne', 'champagne gold')
              OR producttype IN ('food processor', 'garment steamer', 'vacuum cleaner')
            THEN 1 ELSE 0 END AS label
FROM order_goods
