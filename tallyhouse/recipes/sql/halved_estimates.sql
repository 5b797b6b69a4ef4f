SELECT reserving_tool_id, round(medical_amount * 0.5, 2)::DECIMAL(18, 2) AS half_medical
FROM reserving_tool
