WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review'),
rated AS (
    SELECT s.genre, r.series_id, s.title, count(rating) AS rating_count,
           sum((rating * 10)::BIGINT) / (10 * count(rating)) AS avg_rating
    FROM reviews r
    JOIN series s ON s.id = r.series_id
    GROUP BY ALL
    HAVING rating_count >= 10
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, series_id)::INTEGER AS place,
       series_id, title, rating_count, avg_rating
FROM rated
QUALIFY place <= 5
