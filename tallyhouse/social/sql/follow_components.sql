WITH RECURSIVE live AS (
    SELECT user_id AS follower_id, followee_id
    FROM activity
    WHERE kind IN ('follow', 'unfollow') AND user_id <> followee_id
    GROUP BY user_id, followee_id
    HAVING last(kind ORDER BY created_at, event_id) = 'follow'
),
links (a, b) AS (FROM live UNION SELECT followee_id, follower_id FROM live),
lowest (user_id, component_id) USING KEY (user_id) AS (
    SELECT id, id FROM accounts
    UNION ALL
    SELECT b, min(fresh.component_id)
    FROM lowest fresh
    JOIN links ON a = fresh.user_id
    JOIN recurring.lowest known ON known.user_id = b AND known.component_id > fresh.component_id
    GROUP BY b
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM lowest
