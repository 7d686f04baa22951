-- Orders between a profile snapshot and the next, by the tags that the buyers held in it.
WITH users AS (SELECT DISTINCT published_at, user_id AS uid FROM profile_snapshots),
held AS (
    SELECT DISTINCT s.published_at, s.user_id AS uid, t.tag
    FROM profile_snapshots s, unnest(s.tag_ids) AS t(tag) WHERE t.tag IS NOT NULL
), o AS (
    SELECT id, memberid AS uid, orderamount, (SELECT max(published_at) FROM profile_snapshots p WHERE p.published_at <= d.addtime) AS published_at
    FROM (SELECT DISTINCT id, memberid, addtime, orderamount FROM shop_orders) d
), sums AS (
    SELECT published_at, uid, count(*) AS orders, sum(orderamount) AS revenue
    FROM o WHERE uid IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL
), overall AS (
    SELECT u.published_at, count(s.uid) / count(*) AS share FROM users u LEFT JOIN sums s USING (published_at, uid) GROUP BY u.published_at
)
SELECT h.published_at, h.tag AS tag_id, count(*) AS users, count(s.uid) AS buyers,
       CAST(coalesce(sum(s.orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(22, 2)) AS revenue,
       CASE WHEN any_value(a.share) > 0 THEN count(s.uid) / count(*) / any_value(a.share) END AS lift
FROM held h LEFT JOIN sums s USING (published_at, uid) JOIN overall a USING (published_at)
GROUP BY h.published_at, h.tag
