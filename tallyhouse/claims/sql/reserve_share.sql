SELECT reserve_id, claimant_id, claim_number, reserve_amount,
       sum(reserve_amount) OVER (PARTITION BY claimant_id)::DECIMAL(29, 4) AS total_reserve_amount,
       reserve_amount::DOUBLE / nullif(total_reserve_amount, 0)::DOUBLE AS reserve_proportion
FROM reserve
JOIN claimant USING (claimant_id)
JOIN claim USING (claim_id)
