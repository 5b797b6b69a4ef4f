WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY claim_number ORDER BY entered_on) AS from_start,
           rank() OVER (PARTITION BY claim_number ORDER BY entered_on DESC) AS from_end
    FROM publishes
)
SELECT claim_number, f.entered_on AS first_publish_date, l.entered_on AS last_publish_date,
       f.medical_amount AS first_medical_amount, l.medical_amount AS last_medical_amount
FROM ranked f
JOIN ranked l USING (claim_number)
WHERE f.from_start = 1 AND l.from_end = 1
ORDER BY claim_number
