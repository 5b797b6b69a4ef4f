WITH reviews AS (SELECT DISTINCT * FROM activity WHERE kind = 'review')
SELECT a.first_name, a.last_name, r.rating
FROM reviews r
JOIN accounts a ON a.id = r.user_id
