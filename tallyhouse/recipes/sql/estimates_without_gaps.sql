SELECT reserving_tool_id,
       coalesce(medical_amount, 0) AS medical_amount, coalesce(td_amount, 0) AS td_amount,
       coalesce(pd_amount, 0) AS pd_amount, coalesce(expense_amount, 0) AS expense_amount
FROM reserving_tool
