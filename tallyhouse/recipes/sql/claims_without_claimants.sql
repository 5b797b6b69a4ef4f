SELECT c.claim_id, c.claim_number
FROM claim c
LEFT JOIN claimant p ON p.claim_id = c.claim_id
WHERE p.claimant_id IS NULL
