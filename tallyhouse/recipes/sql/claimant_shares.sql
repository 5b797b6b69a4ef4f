WITH totals AS (
    SELECT claimant_id, claim_id, sum(reserve_amount)::DECIMAL(29, 4) AS total_amount
    FROM reserve
    JOIN claimant USING (claimant_id)
    GROUP BY ALL
)
SELECT *, if(claim_id IS NULL, NULL, sum(total_amount) OVER (PARTITION BY claim_id)) AS total,
       total_amount::DOUBLE / nullif(total, 0)::DOUBLE AS share
FROM totals
