SELECT claimant_id, claim_status_id, reopened_reason_id
FROM claimant
WHERE claim_status_id = 1 OR (claim_status_id = 2 AND reopened_reason_id <> 3)
