SELECT reserve_id, replace(note, chr(10), ' ') AS note FROM reserve WHERE note IS NOT NULL
