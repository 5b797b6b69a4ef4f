SELECT reserve_id, claimant_id, entered_on,
       min(entered_on) OVER same_claimant AS first_entered_on,
       max(entered_on) OVER same_claimant AS last_entered_on
FROM reserve
WINDOW same_claimant AS (PARTITION BY claimant_id)
