WITH totals AS (
    SELECT office_id, claim_id, claim_number, sum(reserve_amount)::DECIMAL(29, 4) AS total_amount
    FROM reserve
    JOIN claimant USING (claimant_id)
    JOIN claim USING (claim_id)
    JOIN staff ON user_name = examiner_code
    WHERE office_id IS NOT NULL AND reserve_amount IS NOT NULL
    GROUP BY ALL
)
SELECT office_id,
       row_number() OVER (PARTITION BY office_id ORDER BY total_amount DESC, claim_id)::INTEGER
           AS place,
       claim_id, claim_number, total_amount
FROM totals
QUALIFY place <= 5
