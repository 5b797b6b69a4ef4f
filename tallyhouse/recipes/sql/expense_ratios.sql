SELECT reserving_tool_id,
       expense_amount::DOUBLE / nullif(medical_amount, 0)::DOUBLE AS expense_ratio
FROM reserving_tool
