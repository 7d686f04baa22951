-- Per visitor: RFE scores 1-5 by the activity cut points.
WITH l AS (
    SELECT DISTINCT id, global_user_id, loc_url, log_time
    FROM access_logs WHERE global_user_id IS NOT NULL
), m AS (
    SELECT global_user_id AS uid,
           (DATE '2026-07-01' - DATE '1970-01-01') - floor(epoch(max(log_time)) / 86400.0) AS recency,
           count(loc_url) AS frequency,
           count(DISTINCT loc_url) AS engagements
    FROM l GROUP BY global_user_id
)
SELECT uid,
       CAST(5 - ((recency >= 16)::INT + (recency >= 31)::INT + (recency >= 46)::INT + (recency >= 61)::INT) AS INTEGER) AS r_score,
       CAST(1 + (frequency >= 100)::INT + (frequency >= 200)::INT + (frequency >= 300)::INT + (frequency >= 400)::INT AS INTEGER) AS f_score,
       CAST(1 + (engagements >= 50)::INT + (engagements >= 150)::INT + (engagements >= 200)::INT + (engagements >= 250)::INT AS INTEGER) AS e_score
FROM m
