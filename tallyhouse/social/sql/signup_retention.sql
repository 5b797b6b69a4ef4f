WITH members AS (
    SELECT id AS user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM accounts
    WHERE created_at IS NOT NULL
),
actions AS (
    SELECT user_id, created_at FROM activity UNION ALL SELECT user_id, created_at FROM photos
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INTEGER AS month_offset,
       count(DISTINCT user_id) AS active_users, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM members
JOIN actions USING (user_id)
WHERE created_at >= cohort_month
GROUP BY cohort_month, month_offset, cohort_size
