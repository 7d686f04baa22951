-- Orders modified in the 30 days before 2026-07-01 (half-open, UTC midnights).
SELECT id, ordersn, timezone('UTC', modified) AS modified
FROM shop_orders
WHERE modified >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND modified < TIMESTAMPTZ '2026-07-01 00:00:00+00'
