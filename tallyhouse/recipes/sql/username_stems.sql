SELECT id, regexp_extract(username, '^[^.]*') AS stem FROM accounts
