WITH users AS (
    SELECT id FROM accounts WHERE age IS NULL OR age >= 18
),
stored_photos AS (
    SELECT * FROM photos WHERE user_id IN (FROM users)
),
photo_tags AS (
    SELECT DISTINCT id, tag FROM (SELECT id, unnest(tags) AS tag FROM stored_photos)
    WHERE tag IS NOT NULL
),
likes AS (
    SELECT (user_id IN (FROM users) AND photo_id IN (SELECT id FROM stored_photos)) IS TRUE AS valid
    FROM (SELECT DISTINCT user_id, photo_id FROM activity WHERE kind = 'like')
),
requests AS (
    SELECT *, (
        user_id <> followee_id AND user_id IN (FROM users) AND followee_id IN (FROM users)
    ) IS TRUE AS valid
    FROM (SELECT DISTINCT * FROM activity WHERE kind IN ('follow', 'unfollow'))
),
ordered AS (
    SELECT kind, valid, lag(kind) OVER pair AS kind_before, lead(kind) OVER pair AS kind_after
    FROM requests
    WINDOW pair AS (PARTITION BY user_id, followee_id ORDER BY created_at, event_id)
)
SELECT 'users' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM accounts) - count(*) AS rejected_count
FROM users
UNION ALL
SELECT 'photos', count(*), (SELECT count(*) FROM photos) - count(*) FROM stored_photos
UNION ALL
SELECT 'tags', count(DISTINCT tag), 0 FROM photo_tags
UNION ALL
SELECT 'photo_tags', count(*), 0 FROM photo_tags
UNION ALL
SELECT 'likes', count(*) FILTER (valid), count(*) FILTER (NOT valid) FROM likes
UNION ALL
SELECT 'follows', count(*) FILTER (valid AND kind_after IS NULL), count(*) FILTER (NOT valid)
FROM ordered
WHERE kind = 'follow'
UNION ALL
SELECT 'unfollows', count(*) FILTER (valid AND kind_before = 'follow'), count(*) FILTER (NOT valid)
FROM ordered
WHERE kind = 'unfollow'
