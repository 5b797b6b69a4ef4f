WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
)
SELECT claim_number, min(entered_on) AS first_publish_date, max(entered_on) AS last_publish_date,
       first(medical_amount ORDER BY entered_on, reserving_tool_id) AS first_medical_amount,
       last(medical_amount ORDER BY entered_on, reserving_tool_id) AS last_medical_amount,
       count(*) AS publish_count
FROM publishes
GROUP BY ALL
