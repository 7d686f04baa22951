-- Buyers by recency band on each month's first day and one month before.
WITH dates AS (
    SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS month
), last AS (
    SELECT d.month, o.memberid, max(o.finishtime) AS finish
    FROM dates d JOIN shop_orders o ON o.finishtime < epoch(d.month) AND o.memberid IS NOT NULL
    GROUP BY d.month, o.memberid
), bands AS (
    SELECT l.month, l.memberid, c.id AS tag
    FROM last l JOIN tag_catalog c ON c.pid = 347
      AND (l.month - DATE '1970-01-01') - floor(l.finish / 86400.0)
          BETWEEN CAST(split_part(c.rule, '-', 1) AS BIGINT) AND CAST(split_part(c.rule, '-', 2) AS BIGINT)
), moves AS (
    SELECT coalesce(new.month, old.next) AS month, coalesce(old.tag, 0) AS from_tag, coalesce(new.tag, 0) AS to_tag
    FROM bands new FULL JOIN (SELECT *, CAST(month + INTERVAL 1 MONTH AS DATE) AS next FROM bands) old
      ON old.next = new.month AND old.memberid = new.memberid
)
SELECT month, from_tag, to_tag, count(*) AS buyers
FROM moves WHERE month BETWEEN DATE '2024-08-01' AND DATE '2026-07-01'
GROUP BY month, from_tag, to_tag
