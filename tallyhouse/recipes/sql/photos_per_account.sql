SELECT a.id, a.username, count(*) AS photo_count
FROM accounts a
JOIN photos p ON p.user_id = a.id
GROUP BY ALL
