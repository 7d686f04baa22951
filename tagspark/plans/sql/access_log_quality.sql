-- Daily click-log quality counts by UTC date of log_time.
WITH l AS (
    SELECT *, CAST(timezone('UTC', log_time) AS DATE) AS day,
           strpos(loc_url, '/product/') AS p, strpos(loc_url, '.html') AS h
    FROM access_logs
), c AS (
    SELECT *, CASE WHEN p > 0 AND h >= p + 9 THEN substr(loc_url, p + 9, h - p - 9) END AS cand FROM l
), f AS (
    SELECT *, (global_user_id IS NOT NULL AND loc_url IS NOT NULL
               AND coalesce(regexp_full_match(cand, '[+-]?[0-9]+'), false)
               AND TRY_CAST(cand AS INTEGER) IS NOT NULL) AS pv
    FROM c
)
SELECT day,
       count(*) AS stored_rows,
       count(*) - count(DISTINCT id) AS extra_copies,
       count(DISTINCT id) FILTER (WHERE global_user_id IS NULL) AS anonymous,
       count(DISTINCT id) FILTER (WHERE loc_url IS NULL) AS no_url,
       count(DISTINCT id) FILTER (WHERE pv) AS product_views,
       count(DISTINCT global_user_id) AS users
FROM f GROUP BY day
