SELECT p.id, p.user_id, a.username FROM photos p JOIN accounts a ON a.id = p.user_id
