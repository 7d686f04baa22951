-- Tag 380's source: order lines modified in [2026-01-02, 2026-07-01), its three selected fields.
SELECT cordersn, ogcolor, producttype
FROM order_goods
WHERE modified >= TIMESTAMPTZ '2026-01-02 00:00:00+00' AND modified < TIMESTAMPTZ '2026-07-01 00:00:00+00'
