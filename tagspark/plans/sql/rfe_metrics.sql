-- Per visitor: recency days, log ids with a URL and distinct URLs.
WITH l AS (
    SELECT DISTINCT id, global_user_id, loc_url, log_time
    FROM access_logs WHERE global_user_id IS NOT NULL
)
SELECT global_user_id AS uid,
       CAST((DATE '2026-07-01' - DATE '1970-01-01') - floor(epoch(max(log_time)) / 86400.0) AS INTEGER) AS recency,
       count(loc_url) AS frequency,
       count(DISTINCT loc_url) AS engagements
FROM l GROUP BY global_user_id
