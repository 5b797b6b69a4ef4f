WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
),
firsts AS (FROM publishes QUALIFY entered_on = min(entered_on) OVER (PARTITION BY claim_number)),
lasts AS (FROM publishes QUALIFY entered_on = max(entered_on) OVER (PARTITION BY claim_number))
SELECT claim_number, f.entered_on AS first_publish_date, l.entered_on AS last_publish_date,
       f.medical_amount AS first_medical_amount, l.medical_amount AS last_medical_amount
FROM firsts f
JOIN lasts l USING (claim_number)
ORDER BY claim_number
