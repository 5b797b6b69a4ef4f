-- The mean is rounded in whole numbers, because a double cannot hold an exact half.
WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT s.genre, (
           (20 * sum((rating * 10)::BIGINT) + count(rating)) // (2 * count(rating)) * 0.01
       )::DECIMAL(3, 2) AS avg_rating
FROM reviews r
JOIN series s ON s.id = r.series_id
GROUP BY ALL
ORDER BY avg_rating DESC NULLS LAST
