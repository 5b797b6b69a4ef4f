WITH tagged AS (
    SELECT DISTINCT *
    FROM (SELECT id AS photo_id, created_at, unnest(tags) AS tag_name FROM photos)
    WHERE tag_name IS NOT NULL
)
SELECT count(photo_id) AS total, tag_name
FROM tagged
GROUP BY ALL
ORDER BY total DESC, tag_name
LIMIT 5
