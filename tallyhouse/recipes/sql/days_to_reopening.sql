SELECT claimant_id, (reopened_date::DATE - opened_on::DATE)::INTEGER AS days
FROM claimant
JOIN claim USING (claim_id)
WHERE reopened_date IS NOT NULL
