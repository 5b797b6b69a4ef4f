SELECT c.* REPLACE (if(s.user_name IS NULL, c.examiner_code, s.supervisor) AS examiner_code)
FROM claim c
LEFT JOIN staff s ON s.user_name = c.examiner_code AND s.office_id = 1
