WITH tagged AS (
    SELECT DISTINCT *
    FROM (SELECT id AS photo_id, created_at, unnest(tags) AS tag_name FROM photos)
    WHERE tag_name IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag_name) AS total FROM tagged)
SELECT a.tag_name AS tag_a, b.tag_name AS tag_b, count(*) AS photo_count,
       count(*) * (SELECT count(DISTINCT photo_id) FROM tagged) / (a.total * b.total) AS lift
FROM counted a
JOIN counted b ON a.photo_id = b.photo_id AND a.tag_name < b.tag_name
GROUP BY a.tag_name, b.tag_name, a.total, b.total
HAVING count(*) >= 3
