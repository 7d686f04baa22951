-- Members with typed updates upserted by id: latest non-NULL value per column wins, ties to the greatest.
WITH u AS (SELECT * FROM member_updates WHERE id IS NOT NULL),
per AS (
    SELECT id,
           max({'m': modified, 'v': username}) FILTER (WHERE username IS NOT NULL).v AS username,
           max({'m': modified, 'v': email}) FILTER (WHERE email IS NOT NULL).v AS email,
           max({'m': modified, 'v': gender}) FILTER (WHERE gender IS NOT NULL).v AS gender,
           max({'m': modified, 'v': birthday}) FILTER (WHERE birthday IS NOT NULL).v AS birthday,
           max({'m': modified, 'v': job}) FILTER (WHERE job IS NOT NULL).v AS job,
           max({'m': modified, 'v': politicalface}) FILTER (WHERE politicalface IS NOT NULL).v AS politicalface,
           max({'m': modified, 'v': nationality}) FILTER (WHERE nationality IS NOT NULL).v AS nationality,
           max({'m': modified, 'v': is_blacklist}) FILTER (WHERE is_blacklist IS NOT NULL).v AS is_blacklist,
           max(modified) AS modified
    FROM u GROUP BY id
)
SELECT coalesce(m.id, p.id) AS id,
       coalesce(p.username, m.username) AS username,
       coalesce(p.email, m.email) AS email,
       coalesce(p.gender, m.gender) AS gender,
       coalesce(p.birthday, m.birthday) AS birthday,
       coalesce(p.job, m.job) AS job,
       coalesce(p.politicalface, m.politicalface) AS politicalface,
       coalesce(p.nationality, m.nationality) AS nationality,
       m.marriage, timezone('UTC', m.registertime) AS registertime,
       timezone('UTC', m.lastlogintime) AS lastlogintime, m.money, m.source,
       coalesce(p.is_blacklist, m.is_blacklist) AS is_blacklist,
       timezone('UTC', coalesce(p.modified, m.modified)) AS modified
FROM members m FULL JOIN per p ON p.id = m.id
