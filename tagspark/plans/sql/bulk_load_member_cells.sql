-- One text cell per member and non-NULL column, ordered by row key then qualifier.
WITH t AS (
    SELECT CAST(id AS VARCHAR) AS row_key,
           CAST(id AS VARCHAR) AS "id", username, email, gender, birthday, job, politicalface, nationality, marriage,
           strftime(timezone('UTC', registertime), '%Y-%m-%d %H:%M:%S') AS registertime,
           strftime(timezone('UTC', lastlogintime), '%Y-%m-%d %H:%M:%S') AS lastlogintime,
           CAST(money AS VARCHAR) AS money, source, CAST(is_blacklist AS VARCHAR) AS is_blacklist,
           strftime(timezone('UTC', modified), '%Y-%m-%d %H:%M:%S') AS modified
    FROM members
)
SELECT row_key, qualifier, value
FROM (UNPIVOT t ON "id", username, email, gender, birthday, job, politicalface, nationality, marriage,
      registertime, lastlogintime, money, source, is_blacklist, modified INTO NAME qualifier VALUE value)
ORDER BY row_key, qualifier
