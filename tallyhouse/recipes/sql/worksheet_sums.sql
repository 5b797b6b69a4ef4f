SELECT reserving_tool_id, medical_amount + td_amount + pd_amount + expense_amount AS total_amount,
       medical_amount - expense_amount AS medical_less_expense,
       (medical_amount * 2)::DECIMAL(21, 4) AS doubled_medical
FROM reserving_tool
