SELECT e.user_name AS examiner_code, s.user_name AS supervisor_code, m.user_name AS manager_code,
       count(DISTINCT c.claim_id) AS claim_count,
       count(*) FILTER (claim_status_id = 1 OR (claim_status_id = 2 AND reopened_reason_id <> 3))
           AS open_claimants
FROM staff e
JOIN staff s ON s.user_name = e.supervisor
JOIN staff m ON m.user_name = s.supervisor
LEFT JOIN claim c ON c.examiner_code = e.user_name
LEFT JOIN claimant p ON p.claim_id = c.claim_id
GROUP BY ALL
