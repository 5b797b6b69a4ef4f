WITH changes AS (FROM reserve JOIN claimant USING (claimant_id) JOIN claim USING (claim_id)),
patients AS (
    SELECT claim_number, sum(reserve_amount) AS amount,
           trim(last_name || ' ' || first_name || ' ' || middle_name, ' ') AS patient_name
    FROM changes
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
),
largest AS (
    SELECT claim_number, medical_amount + td_amount + pd_amount + expense_amount AS amount
    FROM reserving_tool
    WHERE is_published
    ORDER BY amount DESC NULLS LAST, reserving_tool_id
    LIMIT 5
),
computed (table_name, claim_number, amount) AS (
    SELECT 'total_incurred', claim_number, sum(reserve_amount)
    FROM changes GROUP BY claimant_id, claim_number
    UNION ALL
    SELECT 'patient_totals', claim_number, amount
    FROM patients WHERE coalesce(length(patient_name), 0) <= 255
    UNION ALL
    SELECT 'medical_cases', claim_number, medical_amount * 2 FROM reserving_tool
    UNION ALL
    SELECT 'largest_publishes', claim_number, amount FROM largest
)
SELECT t.table_name, count(c.table_name) AS row_count, sum(amount)::DOUBLE AS amount_total
FROM (
    VALUES ('total_incurred'), ('patient_totals'), ('medical_cases'), ('largest_publishes')
) t (table_name)
LEFT JOIN computed c ON c.table_name = t.table_name AND coalesce(length(claim_number), 0) <= 30
GROUP BY ALL
