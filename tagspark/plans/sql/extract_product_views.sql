-- Product id of each click-log row's URL, once per log id, rows with a user and a valid id.
WITH l AS (
    SELECT DISTINCT id, global_user_id AS uid, loc_url,
           strpos(loc_url, '/product/') AS p, strpos(loc_url, '.html') AS h
    FROM access_logs
    WHERE global_user_id IS NOT NULL AND loc_url IS NOT NULL
), c AS (
    SELECT id, uid, CASE WHEN p > 0 AND h >= p + 9 THEN substr(loc_url, p + 9, h - p - 9) END AS cand
    FROM l
)
SELECT id, uid, TRY_CAST(cand AS INTEGER) AS item_id
FROM c
WHERE regexp_full_match(cand, '[+-]?[0-9]+') AND TRY_CAST(cand AS INTEGER) IS NOT NULL
