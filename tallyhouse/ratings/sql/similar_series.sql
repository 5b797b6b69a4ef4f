WITH latest AS (
    SELECT user_id, series_id, (last(rating ORDER BY created_at, event_id) * 10)::BIGINT AS x
    FROM activity
    WHERE kind = 'review' AND series_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY ALL
)
SELECT a.series_id AS series_a, b.series_id AS series_b, count(*) AS shared_reviewers,
       CASE
           WHEN min(a.x) = max(a.x) OR min(b.x) = max(b.x) THEN NULL
           WHEN count(*) * sum(a.x * b.x) = sum(a.x) * sum(b.x) THEN 0
           ELSE corr(a.x, b.x)
       END AS correlation
FROM latest a
JOIN latest b ON a.user_id = b.user_id AND a.series_id < b.series_id
GROUP BY ALL
HAVING shared_reviewers >= 5
