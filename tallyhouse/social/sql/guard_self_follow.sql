SELECT DISTINCT event_id, user_id AS follower_id, followee_id,
       user_id IS DISTINCT FROM followee_id AS accepted,
       if(accepted, NULL, '45000') AS sql_state,
       if(accepted, NULL, 'You can''t follow yourself') AS message
FROM activity
WHERE kind = 'follow'
