SELECT reserving_tool_id, claim_number, entered_on, is_published
FROM reserving_tool
WHERE claim_number IS NOT NULL
QUALIFY entered_on = max(entered_on) OVER (PARTITION BY claim_number)
