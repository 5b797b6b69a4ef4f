SELECT reserve_id, lag(reserve_id) OVER alike AS previous_reserve_id, claimant_id, reserve_amount
FROM reserve
WHERE claimant_id IS NOT NULL AND reserve_type_id IS NOT NULL AND reserve_amount IS NOT NULL
  AND entered_by IS NOT NULL AND entered_on IS NOT NULL
WINDOW alike AS (
    PARTITION BY claimant_id, reserve_type_id, reserve_amount, entered_by
    ORDER BY entered_on, reserve_id
)
QUALIFY entered_on <= lag(entered_on) OVER alike + INTERVAL 60 SECONDS
