WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
)
SELECT bucket, sum(reserve_amount)::DECIMAL(29, 4) AS total_amount FROM bucketed GROUP BY ALL
