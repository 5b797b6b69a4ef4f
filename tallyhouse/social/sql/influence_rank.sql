WITH RECURSIVE live AS (
    SELECT user_id AS follower_id, followee_id
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
    GROUP BY user_id, followee_id
    HAVING last(kind ORDER BY created_at, event_id) = 'follow'
),
links AS (
    SELECT *, count(*) OVER (PARTITION BY follower_id) AS degree
    FROM live
    WHERE follower_id IN (SELECT id FROM accounts) AND followee_id IN (SELECT id FROM accounts)
),
ranks (step, user_id, score) AS (
    SELECT 0, id, 1 / count(*) OVER () FROM accounts
    UNION ALL
    SELECT r.step + 1, r.user_id,
           0.85 * coalesce(inflow.received, 0)
               + (0.15 + 0.85 * sum(if(f.follower_id IS NULL, r.score, 0)) OVER ())
               / count(*) OVER ()
    FROM ranks r
    LEFT JOIN (SELECT DISTINCT follower_id FROM links) f ON f.follower_id = r.user_id
    LEFT JOIN (
        SELECT followee_id, sum(score / degree) AS received
        FROM ranks JOIN links ON follower_id = user_id
        GROUP BY followee_id
    ) inflow ON inflow.followee_id = r.user_id
    WHERE r.step < 20
)
SELECT user_id, score FROM ranks WHERE step = 20
