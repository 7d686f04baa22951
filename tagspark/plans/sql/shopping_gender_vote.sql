-- Per buyer: weak-label vote of order lines modified in [2026-01-02, 2026-07-01).
WITH o AS (SELECT DISTINCT id, ordersn, memberid FROM shop_orders),
l AS (
    SELECT o.memberid AS uid,
           CASE WHEN g.ogcolor IN ('cherry pink', 'white', 'champagne', 'champagne gold')
                  OR g.producttype IN ('food processor', 'garment steamer', 'vacuum cleaner')
                THEN 1 ELSE 0 END AS label
    FROM order_goods g JOIN o ON o.ordersn = g.cordersn
    WHERE g.modified >= TIMESTAMPTZ '2026-01-02 00:00:00+00'
      AND g.modified < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      AND o.memberid IS NOT NULL
), v AS (
    SELECT uid, count(*) AS lines,
           count(*) FILTER (WHERE label = 1) AS n1,
           count(*) FILTER (WHERE label = 0) AS n0
    FROM l GROUP BY uid
), w AS (
    SELECT uid, lines, n1::DOUBLE / lines AS share_female,
           CAST(CASE WHEN n0 * 5 >= lines * 3 THEN 0 WHEN n1 * 5 >= lines * 3 THEN 1 ELSE -1 END AS INTEGER) AS vote
    FROM v
)
SELECT w.uid, w.lines, w.share_female, w.vote, c.id AS tag_id
FROM w LEFT JOIN tag_catalog c ON c.pid = 380 AND c.rule = CAST(w.vote AS VARCHAR)
