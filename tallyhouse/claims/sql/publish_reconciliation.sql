WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
),
publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
),
published AS (
    SELECT claim_number,
           last(medical_amount ORDER BY entered_on, reserving_tool_id) AS published_medical
    FROM publishes
    GROUP BY ALL
),
booked AS (
    SELECT claim_number, sum(reserve_amount)::DECIMAL(29, 4) AS booked_medical
    FROM bucketed
    JOIN claimant USING (claimant_id)
    JOIN claim USING (claim_id)
    WHERE bucket = 1 AND claim_number IS NOT NULL
    GROUP BY ALL
)
SELECT claim_number, published_medical, booked_medical,
       (coalesce(published_medical, 0) - coalesce(booked_medical, 0))::DECIMAL(29, 4) AS gap
FROM published
FULL JOIN booked USING (claim_number)
