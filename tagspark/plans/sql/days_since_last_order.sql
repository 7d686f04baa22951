-- Per buyer: latest finishtime (epoch seconds) as a timestamp and whole days to 2026-07-01.
WITH last AS (
    SELECT memberid AS uid, max(finishtime) AS mx
    FROM shop_orders
    WHERE memberid IS NOT NULL
    GROUP BY memberid
)
SELECT uid,
       timezone('UTC', to_timestamp(mx)) AS last_finish,
       CAST((DATE '2026-07-01' - DATE '1970-01-01') - floor(mx / 86400.0) AS INTEGER) AS days
FROM last
