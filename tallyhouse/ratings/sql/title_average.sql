WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT s.title, avg(r.rating) AS avg_rating
FROM reviews r
JOIN series s ON s.id = r.series_id
GROUP BY ALL
ORDER BY avg_rating NULLS FIRST
