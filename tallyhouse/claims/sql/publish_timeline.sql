WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
)
SELECT reserving_tool_id, claim_number, entered_on,
       min(entered_on) OVER (PARTITION BY claim_number) AS first_publish_date,
       max(entered_on) OVER (PARTITION BY claim_number) AS last_publish_date,
       (medical_amount - lag(medical_amount) OVER in_time)::DECIMAL(29, 4) AS medical_change
FROM publishes
WINDOW in_time AS (PARTITION BY claim_number ORDER BY entered_on, reserving_tool_id)
