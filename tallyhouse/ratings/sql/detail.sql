WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT s.title, r.rating, a.first_name || ' ' || a.last_name AS reviewer
FROM reviews r
JOIN series s ON s.id = r.series_id
JOIN accounts a ON a.id = r.user_id
ORDER BY s.title NULLS FIRST
