SELECT reserving_tool_id, claim_number FROM reserving_tool WHERE NOT is_published
