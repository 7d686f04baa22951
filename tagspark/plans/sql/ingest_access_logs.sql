-- Valid eleven-field log lines, one per id (the greatest line wins), split into text fields.
WITH v AS (
    SELECT line, string_split(line, chr(9)) AS f FROM log_lines WHERE len(string_split(line, chr(9))) = 11
), best AS (
    SELECT max(line) AS line FROM v GROUP BY f[1]
), s AS (
    SELECT string_split(line, chr(9)) AS f FROM best
)
SELECT f[1] AS id, f[2] AS log_id, f[3] AS remote_ip, f[4] AS site_global_ticket, f[5] AS site_global_session,
       f[6] AS global_user_id, f[7] AS cookie_text, f[8] AS user_agent, f[9] AS ref_url, f[10] AS loc_url,
       f[11] AS log_time
FROM s
