SELECT id, strftime(created_at, '%A') AS "day" FROM photos
