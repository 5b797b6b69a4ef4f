SELECT reserving_tool_id, claim_number, (medical_amount * 2)::DOUBLE AS worst_case,
       medical_amount::DOUBLE AS best_case
FROM reserving_tool
WHERE coalesce(length(claim_number), 0) <= 30
