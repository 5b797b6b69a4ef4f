WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT s.title, r.rating
FROM reviews r
JOIN series s ON s.id = r.series_id
ORDER BY s.title NULLS FIRST
