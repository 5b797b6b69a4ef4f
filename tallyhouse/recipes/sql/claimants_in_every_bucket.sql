WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
),
listed AS (SELECT code_id FROM claim_codes WHERE kind = 'reserve_type' AND code_id BETWEEN 1 AND 5)
SELECT claimant_id, count(DISTINCT bucket) AS bucket_count
FROM bucketed
WHERE claimant_id IS NOT NULL AND bucket IN (FROM listed)
GROUP BY claimant_id
HAVING bucket_count = (SELECT count(*) FROM listed)
