WITH likes AS (
    SELECT user_id, photo_id, min(created_at) AS liked_at
    FROM activity
    WHERE kind = 'like'
    GROUP BY ALL
)
SELECT l.photo_id, count(*) AS total_likes,
       count(*) FILTER (liked_at >= p.created_at AND liked_at < p.created_at + INTERVAL 24 HOURS)
           AS first_day_likes
FROM likes l
JOIN photos p ON p.id = l.photo_id
GROUP BY ALL
