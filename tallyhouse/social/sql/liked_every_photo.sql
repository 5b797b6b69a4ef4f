WITH likes AS (
    SELECT DISTINCT user_id, photo_id FROM activity WHERE kind = 'like' AND photo_id IS NOT NULL
),
totals AS (
    SELECT user_id, count(*) AS total_likes
    FROM likes
    WHERE photo_id IN (SELECT id FROM photos)
    GROUP BY ALL
)
SELECT a.username, t.user_id, t.total_likes
FROM totals t
JOIN accounts a ON a.id = t.user_id
WHERE t.total_likes = (SELECT count(id) FROM photos)
