SELECT claimant_id, reopened_date, reopened_reason_id FROM claimant WHERE reopened_date IS NOT NULL
