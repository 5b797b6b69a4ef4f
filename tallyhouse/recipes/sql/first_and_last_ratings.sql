WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review'),
firsts AS (FROM reviews QUALIFY created_at = min(created_at) OVER (PARTITION BY user_id)),
lasts AS (FROM reviews QUALIFY created_at = max(created_at) OVER (PARTITION BY user_id))
SELECT user_id, f.created_at AS first_created_at, f.rating AS first_rating,
       l.created_at AS last_created_at, l.rating AS last_rating
FROM firsts f
JOIN lasts l USING (user_id)
