-- Tags gained and lost between consecutive profile snapshots, per user and parent tag.
WITH times AS (
    SELECT published_at, lead(published_at) OVER (ORDER BY published_at) AS next_at, min(published_at) OVER () AS first_at
    FROM (SELECT DISTINCT published_at FROM profile_snapshots)
), held AS (
    SELECT DISTINCT s.published_at, s.user_id AS uid, t.tag
    FROM profile_snapshots s, unnest(s.tag_ids) AS t(tag) WHERE t.tag IS NOT NULL
), gained AS (
    SELECT h.published_at, h.uid, h.tag, TRUE AS is_new
    FROM held h JOIN times t USING (published_at)
    WHERE h.published_at > t.first_at AND NOT EXISTS (
        SELECT 1 FROM held o JOIN times b USING (published_at) WHERE b.next_at = h.published_at AND o.uid = h.uid AND o.tag = h.tag)
), lost AS (
    SELECT t.next_at AS published_at, h.uid, h.tag, FALSE AS is_new
    FROM held h JOIN times t USING (published_at)
    WHERE t.next_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held n WHERE n.published_at = t.next_at AND n.uid = h.uid AND n.tag = h.tag)
)
SELECT m.published_at, c.pid AS family_id, m.uid,
       coalesce(list_sort(list(m.tag) FILTER (m.is_new)), []::BIGINT[]) AS added,
       coalesce(list_sort(list(m.tag) FILTER (NOT m.is_new)), []::BIGINT[]) AS removed
FROM (SELECT * FROM gained UNION ALL SELECT * FROM lost) m JOIN tag_catalog c ON c.id = m.tag
GROUP BY m.published_at, c.pid, m.uid
