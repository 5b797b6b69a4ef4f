SELECT * FROM accounts WHERE age >= 18 OR age IS NULL
