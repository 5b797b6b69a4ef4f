SELECT date_trunc('month', created_at)::DATE AS "month", kind, count(*) AS row_count
FROM activity
GROUP BY ALL
