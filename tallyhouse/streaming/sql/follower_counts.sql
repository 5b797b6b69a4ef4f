WITH live AS (
    SELECT user_id AS follower_id, followee_id
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
    GROUP BY user_id, followee_id
    HAVING last(kind ORDER BY created_at, event_id) = 'follow'
)
SELECT followee_id, count(*) AS followers FROM live GROUP BY ALL
