-- Per rule or statistics business tag: users whose family tags a batch would keep, change, add or leave untouched.
WITH p AS (
    SELECT user_id AS uid,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(coalesce(tag_ids, ''), ','),
                   lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
               lambda x: x IS NOT NULL))) AS tag_ids
    FROM tag_profiles
), codes AS (
    SELECT m.id AS uid, c.id AS tag_id, c.pid AS fam
    FROM members m JOIN tag_catalog c
      ON (c.pid = 318 AND m.gender = c.rule) OR (c.pid = 321 AND m.job = c.rule)
      OR (c.pid = 328 AND m.politicalface = c.rule) OR (c.pid = 332 AND m.nationality = c.rule)
), bday AS (
    SELECT id AS uid, CAST(replace(birthday, '-', '') AS BIGINT) AS value
    FROM members WHERE regexp_full_match(replace(birthday, '-', ''), '[0-9]{8}')
), ages AS (
    SELECT b.uid, c.id AS tag_id, 338 AS fam FROM bday b JOIN tag_catalog c ON c.pid = 338
      AND b.value BETWEEN CAST(split_part(c.rule, '-', 1) AS BIGINT) AND CAST(split_part(c.rule, '-', 2) AS BIGINT)
), last AS (
    SELECT memberid AS uid, max(finishtime) AS mx FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid
), cycle AS (
    SELECT l.uid, c.id AS tag_id, 347 AS fam FROM last l JOIN tag_catalog c ON c.pid = 347
      AND (DATE '2026-07-01' - DATE '1970-01-01') - floor(l.mx / 86400.0)
          BETWEEN CAST(split_part(c.rule, '-', 1) AS BIGINT) AND CAST(split_part(c.rule, '-', 2) AS BIGINT)
    WHERE l.mx IS NOT NULL
), cnt AS (
    SELECT memberid, paymentcode, count(DISTINCT id) AS n FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid, paymentcode
), best AS (
    SELECT memberid, paymentcode, row_number() OVER (PARTITION BY memberid ORDER BY n DESC, paymentcode ASC NULLS LAST) AS rn FROM cnt
), pay AS (
    SELECT b.memberid AS uid, c.id AS tag_id, 356 AS fam FROM best b JOIN tag_catalog c ON c.pid = 356 AND c.rule = b.paymentcode WHERE b.rn = 1
), assigned AS (
    SELECT * FROM codes UNION ALL SELECT * FROM ages UNION ALL SELECT * FROM cycle UNION ALL SELECT * FROM pay
), old AS (
    SELECT x.uid, c.pid AS fam, list_sort(list(DISTINCT x.tag_id)) AS old_tags
    FROM (SELECT uid, unnest(tag_ids) AS tag_id FROM p) x
    JOIN tag_catalog c ON c.id = x.tag_id AND c.pid IN (318, 321, 328, 332, 338, 347, 356)
    GROUP BY x.uid, c.pid
), new AS (
    SELECT uid, fam, list_sort(list(DISTINCT tag_id)) AS new_tags FROM assigned GROUP BY uid, fam
), j AS (
    SELECT coalesce(old.fam, new.fam) AS fam,
           CASE WHEN new.new_tags IS NULL THEN 'untouched'
                WHEN old.old_tags IS NULL THEN 'added'
                WHEN old.old_tags = new.new_tags THEN 'kept'
                ELSE 'changed' END AS status
    FROM old FULL JOIN new ON old.uid = new.uid AND old.fam = new.fam
), fams AS (
    SELECT * FROM (VALUES (318), (321), (328), (332), (338), (347), (356)) t(fam)
)
SELECT CAST(f.fam AS BIGINT) AS tag_id,
       count(*) FILTER (WHERE j.status = 'kept') AS kept,
       count(*) FILTER (WHERE j.status = 'changed') AS changed,
       count(*) FILTER (WHERE j.status = 'added') AS added,
       count(*) FILTER (WHERE j.status = 'untouched') AS untouched
FROM fams f LEFT JOIN j ON j.fam = f.fam
GROUP BY f.fam
