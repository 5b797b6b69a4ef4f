WITH RECURSIVE teams (head, member) AS (
    SELECT user_name, user_name FROM staff
    UNION
    SELECT head, user_name FROM teams JOIN staff ON supervisor = member
)
SELECT head AS user_name, count(DISTINCT member) AS team_size,
       count(DISTINCT claim_id) AS claim_count,
       coalesce(sum(reserve_amount), 0)::DECIMAL(29, 4) AS total_amount
FROM teams
LEFT JOIN claim ON examiner_code = member
LEFT JOIN claimant USING (claim_id)
LEFT JOIN reserve USING (claimant_id)
GROUP BY head
