WITH live AS (
    SELECT user_id AS follower_id, followee_id
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
    GROUP BY user_id, followee_id
    HAVING last(kind ORDER BY created_at, event_id) = 'follow'
),
candidates AS (
    SELECT a.follower_id AS user_id, b.followee_id AS suggested_id, count(*) AS shared_count
    FROM live a
    JOIN live b ON b.follower_id = a.followee_id AND b.followee_id <> a.follower_id
    ANTI JOIN live c ON c.follower_id = a.follower_id AND c.followee_id = b.followee_id
    GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY shared_count DESC, suggested_id)::INTEGER
           AS place,
       suggested_id, shared_count
FROM candidates
QUALIFY place <= 5
