WITH totals AS (
    SELECT claim_number, sum(reserve_amount)::DOUBLE AS total_reserve_amount,
           trim(last_name || ' ' || first_name || ' ' || middle_name, ' ') AS patient_name
    FROM reserve
    JOIN claimant USING (claimant_id)
    JOIN claim USING (claim_id)
    WHERE patient_id IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM totals
WHERE coalesce(length(claim_number), 0) <= 30 AND coalesce(length(patient_name), 0) <= 255
