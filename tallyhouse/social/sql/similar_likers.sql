WITH likes AS (
    SELECT DISTINCT user_id, photo_id FROM activity WHERE kind = 'like' AND photo_id IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM likes QUALIFY size >= 5)
SELECT a.user_id AS user_a, b.user_id AS user_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b ON a.photo_id = b.photo_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
