WITH RECURSIVE chains AS (
    SELECT user_name AS examiner_code, [user_name] AS visited, supervisor, reserve_limit FROM staff
    UNION ALL
    SELECT examiner_code, list_append(visited, s.user_name), s.supervisor, s.reserve_limit
    FROM chains c
    JOIN staff s ON s.user_name = c.supervisor
    WHERE NOT list_contains(visited, s.user_name)
),
at_limit AS (
    SELECT claim_id, claim_number, examiner_code,
           sum(reserve_amount)::DECIMAL(29, 4) AS total_amount
    FROM reserve
    JOIN claimant USING (claimant_id)
    JOIN claim USING (claim_id)
    JOIN staff ON user_name = examiner_code
    WHERE claim_status_id = 1 OR (claim_status_id = 2 AND reopened_reason_id <> 3)
    GROUP BY claim_id, claim_number, examiner_code, reserve_limit
    HAVING sum(reserve_amount) >= reserve_limit
)
SELECT a.*, visited[-1] AS approver_code, (len(visited) - 1)::INTEGER AS levels_up
FROM at_limit a
LEFT JOIN chains c ON c.examiner_code = a.examiner_code AND c.reserve_limit > a.total_amount
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY len(visited)) = 1
