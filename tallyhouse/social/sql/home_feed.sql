WITH live AS (
    SELECT user_id, followee_id AS owner_id
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
    GROUP BY user_id, followee_id
    HAVING last(kind ORDER BY created_at, event_id) = 'follow'
),
likes AS (SELECT DISTINCT user_id, photo_id FROM activity WHERE kind = 'like'),
feeds AS (
    SELECT f.user_id,
           row_number() OVER (PARTITION BY f.user_id ORDER BY p.created_at DESC, p.id)::INTEGER
               AS place,
           p.id AS photo_id, owner_id, o.username AS owner_name, p.created_at AS posted_at
    FROM live f
    JOIN accounts r ON r.id = f.user_id
    JOIN accounts o ON o.id = f.owner_id
    JOIN photos p ON p.user_id = f.owner_id AND p.created_at IS NOT NULL
    QUALIFY place <= 20
)
SELECT *, (SELECT count(*) FROM likes l WHERE l.photo_id = f.photo_id) AS total_likes,
       EXISTS (FROM likes l WHERE l.photo_id = f.photo_id AND l.user_id = f.user_id) AS liked
FROM feeds f
