WITH likes AS (
    SELECT DISTINCT user_id, photo_id FROM activity WHERE kind = 'like' AND photo_id IS NOT NULL
),
totals AS (SELECT photo_id, count(*) AS total FROM likes GROUP BY ALL)
SELECT p.id, p.image_url, t.total, a.username
FROM totals t
JOIN photos p ON p.id = t.photo_id
JOIN accounts a ON a.id = p.user_id
ORDER BY t.total DESC, p.id
LIMIT 1
