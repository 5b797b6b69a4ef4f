SELECT claimants, count(*) AS claims
FROM (SELECT count(*) AS claimants FROM claimant WHERE claim_id IS NOT NULL GROUP BY claim_id)
GROUP BY claimants
