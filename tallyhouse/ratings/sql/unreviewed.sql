WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT s.title AS unreviewed_series FROM series s ANTI JOIN reviews r ON r.series_id = s.id
UNION ALL
SELECT s.title FROM series s JOIN reviews r ON r.series_id = s.id AND r.rating IS NULL
