WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
)
SELECT claim_number, claim_id FROM claim WHERE claim_number IN (SELECT claim_number FROM publishes)
