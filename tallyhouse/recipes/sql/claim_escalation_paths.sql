SELECT c.claim_id, c.examiner_code, s.user_name AS supervisor_code, m.user_name AS manager_code
FROM claim c
JOIN staff e ON e.user_name = c.examiner_code
JOIN staff s ON s.user_name = e.supervisor
JOIN staff m ON m.user_name = s.supervisor
