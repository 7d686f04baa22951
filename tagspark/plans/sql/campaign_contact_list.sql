-- Members of the audience among the refreshed profiles, with a name and an address.
WITH published AS (
    WITH cells AS (
        WITH t AS (
            SELECT CAST(id AS VARCHAR) AS row_key,
                   CAST(id AS VARCHAR) AS "id", username, email, gender, birthday, job, politicalface, nationality, marriage,
                   strftime(timezone('UTC', registertime), '%Y-%m-%d %H:%M:%S') AS registertime,
                   strftime(timezone('UTC', lastlogintime), '%Y-%m-%d %H:%M:%S') AS lastlogintime,
                   CAST(money AS VARCHAR) AS money, source, CAST(is_blacklist AS VARCHAR) AS is_blacklist,
                   strftime(timezone('UTC', modified), '%Y-%m-%d %H:%M:%S') AS modified
            FROM members
        ), stored AS (
            SELECT row_key, qualifier, value
            FROM (UNPIVOT t ON "id", username, email, gender, birthday, job, politicalface, nationality, marriage,
                  registertime, lastlogintime, money, source, is_blacklist, modified INTO NAME qualifier VALUE value)
        ), u AS (
            SELECT CAST(id AS VARCHAR) AS row_key, modified AS ord,
                   CAST(id AS VARCHAR) AS "id", username, email, gender, birthday, job, politicalface, nationality,
                   CAST(is_blacklist AS VARCHAR) AS is_blacklist,
                   strftime(timezone('UTC', modified), '%Y-%m-%d %H:%M:%S') AS modified
            FROM member_updates WHERE id IS NOT NULL
        ), upd AS (
            SELECT row_key, qualifier, value, ord
            FROM (UNPIVOT u ON "id", username, email, gender, birthday, job, politicalface, nationality, is_blacklist, modified
                  INTO NAME qualifier VALUE value)
            WHERE regexp_matches(value, '\S')
        ), allc AS (
            SELECT row_key, qualifier, value, 1 AS src, ord FROM upd
            UNION ALL
            SELECT row_key, qualifier, value, 0 AS src, NULL AS ord FROM stored
        )
        SELECT row_key, qualifier, value FROM (
            SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY src DESC, ord DESC NULLS LAST, value DESC) AS rn
            FROM allc
        ) WHERE rn = 1
    ), refreshed AS (
        SELECT CAST(row_key AS BIGINT) AS id,
               max(value) FILTER (qualifier = 'gender') AS gender,
               max(value) FILTER (qualifier = 'job') AS job,
               max(value) FILTER (qualifier = 'politicalface') AS politicalface,
               max(value) FILTER (qualifier = 'nationality') AS nationality,
               max(value) FILTER (qualifier = 'birthday') AS birthday,
               max(value) FILTER (qualifier = 'is_blacklist') AS is_blacklist
        FROM cells GROUP BY row_key
    ), p AS (
        SELECT user_id AS uid,
               list_sort(list_distinct(list_filter(
                   list_transform(string_split(coalesce(tag_ids, ''), ','),
                       lambda x: TRY_CAST(CASE WHEN regexp_full_match(trim(x), '[+-]?[0-9]+') THEN trim(x) END AS BIGINT)),
                   lambda x: x IS NOT NULL))) AS tag_ids
        FROM tag_profiles
    ),
    codes AS (
        SELECT m.id AS uid, c.id AS tag_id, c.pid AS fam
        FROM refreshed m JOIN tag_catalog c
          ON (c.pid = 318 AND m.gender = c.rule) OR (c.pid = 321 AND m.job = c.rule)
          OR (c.pid = 328 AND m.politicalface = c.rule) OR (c.pid = 332 AND m.nationality = c.rule)
    ), bday AS (
        SELECT id AS uid, CAST(replace(birthday, '-', '') AS BIGINT) AS value
        FROM refreshed WHERE regexp_full_match(replace(birthday, '-', ''), '[0-9]{8}')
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
    ), old_rows AS (
        SELECT uid, unnest(tag_ids) AS tag_id FROM p
    ), kept AS (
        SELECT o.uid, o.tag_id FROM old_rows o
        WHERE NOT EXISTS (
            SELECT 1 FROM assigned a JOIN tag_catalog c ON c.pid = a.fam
            WHERE a.uid = o.uid AND c.id = o.tag_id)
    ), merged AS (
        SELECT uid, tag_id FROM kept UNION SELECT uid, tag_id FROM assigned
    ), users AS (
        SELECT uid FROM p UNION SELECT uid FROM assigned
    )
    SELECT u.uid,
           coalesce(list_sort(list(DISTINCT m.tag_id) FILTER (WHERE m.tag_id IS NOT NULL)), []::BIGINT[]) AS tag_ids
    FROM users u LEFT JOIN merged m ON m.uid = u.uid
    WHERE u.uid NOT IN (SELECT id FROM refreshed WHERE is_blacklist = '1')
    GROUP BY u.uid
), member_cells AS (
    WITH t AS (
        SELECT CAST(id AS VARCHAR) AS row_key,
               CAST(id AS VARCHAR) AS "id", username, email, gender, birthday, job, politicalface, nationality, marriage,
               strftime(timezone('UTC', registertime), '%Y-%m-%d %H:%M:%S') AS registertime,
               strftime(timezone('UTC', lastlogintime), '%Y-%m-%d %H:%M:%S') AS lastlogintime,
               CAST(money AS VARCHAR) AS money, source, CAST(is_blacklist AS VARCHAR) AS is_blacklist,
               strftime(timezone('UTC', modified), '%Y-%m-%d %H:%M:%S') AS modified
        FROM members
    ), stored AS (
        SELECT row_key, qualifier, value
        FROM (UNPIVOT t ON "id", username, email, gender, birthday, job, politicalface, nationality, marriage,
              registertime, lastlogintime, money, source, is_blacklist, modified INTO NAME qualifier VALUE value)
    ), u AS (
        SELECT CAST(id AS VARCHAR) AS row_key, modified AS ord,
               CAST(id AS VARCHAR) AS "id", username, email, gender, birthday, job, politicalface, nationality,
               CAST(is_blacklist AS VARCHAR) AS is_blacklist,
               strftime(timezone('UTC', modified), '%Y-%m-%d %H:%M:%S') AS modified
        FROM member_updates WHERE id IS NOT NULL
    ), upd AS (
        SELECT row_key, qualifier, value, ord
        FROM (UNPIVOT u ON "id", username, email, gender, birthday, job, politicalface, nationality, is_blacklist, modified
              INTO NAME qualifier VALUE value)
        WHERE regexp_matches(value, '\S')
    ), allc AS (
        SELECT row_key, qualifier, value, 1 AS src, ord FROM upd
        UNION ALL
        SELECT row_key, qualifier, value, 0 AS src, NULL AS ord FROM stored
    )
    SELECT row_key, qualifier, value FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, qualifier ORDER BY src DESC, ord DESC NULLS LAST, value DESC) AS rn
        FROM allc
    ) WHERE rn = 1
), contacts AS (
    SELECT CAST(row_key AS BIGINT) AS uid, max(value) FILTER (qualifier = 'username') AS username, max(value) FILTER (qualifier = 'email') AS email
    FROM member_cells GROUP BY row_key
)
SELECT uid, username, email FROM contacts JOIN published USING (uid)
WHERE regexp_matches(email, '\S') AND list_has_all(tag_ids, [320]) AND list_has_any(tag_ids, [326, 327]) AND NOT list_has_any(tag_ids, [383])
