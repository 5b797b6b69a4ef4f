SELECT id, username, age, coalesce(age >= 18, true) AS accepted,
       if(accepted, NULL, '45000') AS sql_state, if(accepted, NULL, 'Must be an adult') AS message
FROM accounts
