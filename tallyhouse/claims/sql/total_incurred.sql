SELECT claimant_id, claim_number, sum(reserve_amount)::DOUBLE AS total_incurred_amount
FROM reserve
JOIN claimant USING (claimant_id)
JOIN claim USING (claim_id)
WHERE coalesce(length(claim_number), 0) <= 30
GROUP BY ALL
