SELECT count(*) / (SELECT nullif(count(*), 0) FROM accounts) AS "avg" FROM photos
