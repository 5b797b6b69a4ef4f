SELECT claim_id, count(*) AS claimants
FROM claimant
WHERE claim_id IS NOT NULL
GROUP BY claim_id
HAVING claimants > 1
