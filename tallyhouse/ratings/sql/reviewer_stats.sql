-- The mean is rounded in whole numbers, because a double cannot hold an exact half.
WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT a.first_name, a.last_name, count(rating) AS "count",
       coalesce(max(rating), 0)::DECIMAL(2, 1) AS max_rating,
       coalesce(min(rating), 0)::DECIMAL(2, 1) AS min_rating,
       coalesce(
           (20 * sum((rating * 10)::BIGINT) + count(rating)) // (2 * count(rating)) * 0.01, 0
       )::DECIMAL(3, 2) AS avg_rating,
       if(count(event_id) > 0, 'active', 'inactive') AS status
FROM accounts a
LEFT JOIN reviews r ON r.user_id = a.id
GROUP BY a.first_name, a.last_name
ORDER BY avg(rating) DESC NULLS LAST
