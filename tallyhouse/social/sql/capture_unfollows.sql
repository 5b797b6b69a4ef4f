WITH follow_events AS (
    SELECT DISTINCT event_id, kind, user_id AS follower_id, followee_id, created_at
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
)
SELECT event_id, follower_id, followee_id, created_at AS unfollowed_at
FROM follow_events
WINDOW pair AS (PARTITION BY follower_id, followee_id ORDER BY created_at, event_id)
QUALIFY kind = 'unfollow' AND lag(kind) OVER pair = 'follow'
