WITH balances AS (
    SELECT reserve_id, claimant_id, entered_on, coalesce(reserve_amount, 0) AS amount,
           sum(amount) OVER (
               PARTITION BY claimant_id ORDER BY entered_on, reserve_id
           )::DECIMAL(29, 4) AS balance
    FROM reserve
    WHERE claimant_id IS NOT NULL AND entered_on IS NOT NULL
)
SELECT reserve_id, claimant_id, examiner_code, entered_on, balance, reserve_limit
FROM balances
JOIN claimant USING (claimant_id)
JOIN claim USING (claim_id)
JOIN staff ON user_name = examiner_code
WHERE balance - amount < reserve_limit AND balance >= reserve_limit
