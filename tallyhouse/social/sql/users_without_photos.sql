SELECT a.id, a.username FROM accounts a ANTI JOIN photos p ON p.user_id = a.id
