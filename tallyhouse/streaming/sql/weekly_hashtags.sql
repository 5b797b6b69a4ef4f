WITH tagged AS (
    SELECT DISTINCT *
    FROM (SELECT id AS photo_id, created_at, unnest(tags) AS tag_name FROM photos)
    WHERE tag_name IS NOT NULL
),
totals AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, tag_name, count(*) AS total
    FROM tagged
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY total DESC, tag_name)::INTEGER AS place,
       tag_name, total
FROM totals
QUALIFY place <= 5
