-- Per rule or statistics business tag: population, users tagged and users matching no rule.
WITH codes AS (
    SELECT m.id AS uid, c.pid AS fam
    FROM members m JOIN tag_catalog c
      ON (c.pid = 318 AND m.gender = c.rule) OR (c.pid = 321 AND m.job = c.rule)
      OR (c.pid = 328 AND m.politicalface = c.rule) OR (c.pid = 332 AND m.nationality = c.rule)
), bday AS (
    SELECT id AS uid, CAST(replace(birthday, '-', '') AS BIGINT) AS value
    FROM members WHERE regexp_full_match(replace(birthday, '-', ''), '[0-9]{8}')
), ages AS (
    SELECT b.uid, 338 AS fam FROM bday b JOIN tag_catalog c ON c.pid = 338
      AND b.value BETWEEN CAST(split_part(c.rule, '-', 1) AS BIGINT) AND CAST(split_part(c.rule, '-', 2) AS BIGINT)
), last AS (
    SELECT memberid AS uid, max(finishtime) AS mx FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid
), cycle AS (
    SELECT l.uid, 347 AS fam FROM last l JOIN tag_catalog c ON c.pid = 347
      AND (DATE '2026-07-01' - DATE '1970-01-01') - floor(l.mx / 86400.0)
          BETWEEN CAST(split_part(c.rule, '-', 1) AS BIGINT) AND CAST(split_part(c.rule, '-', 2) AS BIGINT)
    WHERE l.mx IS NOT NULL
), cnt AS (
    SELECT memberid, paymentcode, count(DISTINCT id) AS n FROM shop_orders WHERE memberid IS NOT NULL GROUP BY memberid, paymentcode
), best AS (
    SELECT memberid, paymentcode, row_number() OVER (PARTITION BY memberid ORDER BY n DESC, paymentcode ASC NULLS LAST) AS rn FROM cnt
), pay AS (
    SELECT b.memberid AS uid, 356 AS fam FROM best b JOIN tag_catalog c ON c.pid = 356 AND c.rule = b.paymentcode WHERE b.rn = 1
), tagged AS (
    SELECT DISTINCT uid, fam FROM (SELECT * FROM codes UNION ALL SELECT * FROM ages UNION ALL SELECT * FROM cycle UNION ALL SELECT * FROM pay)
), fams AS (
    SELECT id AS fam, name FROM tag_catalog WHERE id IN (318, 321, 328, 332, 338, 347, 356)
), pop AS (
    SELECT f.fam, f.name, u.uid
    FROM fams f JOIN (SELECT DISTINCT id AS uid FROM members) u ON f.fam NOT IN (347, 356)
    UNION ALL
    SELECT f.fam, f.name, u.uid
    FROM fams f JOIN (SELECT DISTINCT memberid AS uid FROM shop_orders WHERE memberid IS NOT NULL) u ON f.fam IN (347, 356)
)
SELECT CAST(pop.fam AS BIGINT) AS tag_id, pop.name,
       count(*) AS population, count(t.uid) AS tagged, count(*) - count(t.uid) AS untagged
FROM pop LEFT JOIN tagged t ON t.uid = pop.uid AND t.fam = pop.fam
GROUP BY pop.fam, pop.name
