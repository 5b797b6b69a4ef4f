SELECT strftime(created_at, '%A') AS "day", count(*) AS num_of_users
FROM accounts
GROUP BY ALL
ORDER BY 2 DESC
