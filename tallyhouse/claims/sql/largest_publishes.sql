WITH largest AS (
    SELECT reserving_tool_id, claim_number, entered_on,
           medical_amount + td_amount + pd_amount + expense_amount AS total
    FROM reserving_tool
    WHERE is_published
    ORDER BY total DESC NULLS LAST, reserving_tool_id
    LIMIT 5
)
SELECT reserving_tool_id, claim_number, entered_on AS published_date,
       total::DOUBLE AS total_reserving_amount
FROM largest
WHERE coalesce(length(claim_number), 0) <= 30
