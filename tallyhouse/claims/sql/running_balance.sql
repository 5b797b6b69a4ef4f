SELECT reserve_id, claimant_id, entered_on,
       sum(coalesce(reserve_amount, 0)) OVER (
           PARTITION BY claimant_id ORDER BY entered_on, reserve_id
       )::DECIMAL(29, 4) AS balance
FROM reserve
WHERE claimant_id IS NOT NULL AND entered_on IS NOT NULL
