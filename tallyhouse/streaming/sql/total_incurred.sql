SELECT claimant_id, claim_number, sum(reserve_amount)::DECIMAL(29, 4) AS total_incurred_amount,
       coalesce(sum(reserve_amount) >= max(reserve_limit), false) AS at_limit
FROM reserve
JOIN claimant USING (claimant_id)
JOIN claim USING (claim_id)
LEFT JOIN staff ON user_name = examiner_code
GROUP BY ALL
