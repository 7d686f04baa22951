-- Member cells with the non-blank update cells applied: latest modified wins, then the greatest value.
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
