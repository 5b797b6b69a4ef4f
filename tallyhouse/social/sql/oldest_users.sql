SELECT id, username FROM accounts ORDER BY created_at NULLS FIRST, id LIMIT 5
