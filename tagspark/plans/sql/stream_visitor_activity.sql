WITH parts AS (
  SELECT line, string_split(line, chr(9)) AS p FROM log_lines
), typed AS (
  SELECT line, TRY_CAST(p[1] AS BIGINT) AS id, NULLIF(p[6], '') AS uid_text, TRY_CAST(NULLIF(p[6], '') AS BIGINT) AS uid,
         NULLIF(p[10], '') AS loc_url, regexp_replace(p[11], '\r$', '') AS time_text
  FROM parts WHERE len(p) = 11 AND regexp_full_match(p[1], '[0-9]+')
), loaded AS (
  SELECT line, id, uid, loc_url, TRY_CAST(time_text AS TIMESTAMP) AS log_time
  FROM typed
  WHERE id IS NOT NULL AND (uid_text IS NULL OR (uid IS NOT NULL AND regexp_full_match(uid_text, '[0-9]+')))
    AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND TRY_CAST(time_text AS TIMESTAMP) IS NOT NULL
), best AS (
  SELECT arg_max(struct_pack(uid, loc_url, log_time), encode(line)) AS r
  FROM loaded WHERE id NOT IN (SELECT id FROM access_logs) GROUP BY id
), views AS (
  SELECT r.uid AS uid, r.loc_url AS loc_url, r.log_time AS log_time FROM best
  UNION ALL
  SELECT uid, loc_url, log_time FROM (
    SELECT DISTINCT id, global_user_id AS uid, loc_url, log_time::TIMESTAMP AS log_time FROM access_logs)
)
SELECT uid, date_diff('day', max(log_time)::DATE, DATE '2026-07-01')::INT AS recency,
       count(loc_url) AS frequency, count(DISTINCT loc_url) AS engagements
FROM views WHERE uid IS NOT NULL GROUP BY uid
