WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
)
SELECT CASE grouping(office_id, bucket) WHEN 0 THEN 'bucket' WHEN 1 THEN 'office' ELSE 'all' END
           AS level,
       office_id, bucket, sum(reserve_amount)::DECIMAL(29, 4) AS total_amount,
       count(*) AS change_count, count(DISTINCT claim_id) AS claim_count
FROM bucketed
JOIN claimant USING (claimant_id)
JOIN claim USING (claim_id)
JOIN staff ON user_name = examiner_code
GROUP BY ROLLUP (office_id, bucket)
HAVING count(*) > 0
