WITH follow_events AS (
    SELECT DISTINCT event_id, kind, user_id AS follower_id, followee_id, created_at
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
),
lasting AS (
    SELECT *
    FROM follow_events
    QUALIFY count(*) FILTER (kind = 'unfollow') OVER (
        PARTITION BY follower_id, followee_id ORDER BY created_at DESC, event_id DESC
    ) = 0
)
SELECT follower_id, followee_id, min(created_at) AS followed_at FROM lasting GROUP BY ALL
