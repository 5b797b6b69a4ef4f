WITH likes AS (
    SELECT DISTINCT user_id, photo_id FROM activity WHERE kind = 'like' AND photo_id IS NOT NULL
),
live AS (
    SELECT user_id AS follower_id, followee_id
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
    GROUP BY user_id, followee_id
    HAVING last(kind ORDER BY created_at, event_id) = 'follow'
),
liked AS (
    SELECT l.user_id AS giver, p.user_id AS owner FROM likes l JOIN photos p ON p.id = photo_id
),
mutual AS (FROM live INTERSECT SELECT followee_id, follower_id FROM live)
SELECT a.id AS user_id,
       (SELECT count(*) FROM photos p WHERE p.user_id = a.id) AS photo_count,
       (SELECT count(*) FROM liked WHERE giver = a.id) AS likes_given,
       (SELECT count(*) FROM liked WHERE owner = a.id) AS likes_received,
       (SELECT count(*) FROM live WHERE followee_id = a.id) AS followers,
       (SELECT count(*) FROM live WHERE follower_id = a.id) AS followees,
       (SELECT count(*) FROM mutual WHERE follower_id = a.id) AS mutuals
FROM accounts a
