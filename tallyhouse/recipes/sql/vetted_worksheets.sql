WITH judged AS (
    SELECT reserving_tool_id,
           CASE
               WHEN claim_number IS NULL THEN 'A worksheet needs a claim number'
               WHEN is_published AND medical_amount <= 0 THEN 'Nothing to publish'
           END AS message
    FROM reserving_tool
)
SELECT reserving_tool_id, message IS NULL AS accepted, if(accepted, NULL, '45000') AS sql_state,
       message
FROM judged
