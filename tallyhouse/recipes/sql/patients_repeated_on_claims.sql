SELECT claim_id, patient_id, count(*) AS row_count
FROM claimant
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
UNION ALL
SELECT NULL, NULL, count(*)
FROM claimant
WHERE claim_id IS NULL OR patient_id IS NULL
HAVING count(*) > 0
