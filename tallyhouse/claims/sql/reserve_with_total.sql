SELECT reserve_id, claim_number, reserve_amount,
       (sum(reserve_amount) OVER same_number)::DECIMAL(29, 4) AS total_reserve_amount
FROM reserve
JOIN claimant USING (claimant_id)
JOIN claim USING (claim_id)
WHERE claim_number IS NOT NULL
WINDOW same_number AS (PARTITION BY claim_number)
QUALIFY count(DISTINCT claimant_id) OVER same_number = 1
