WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
)
SELECT claimant_id,
       (sum(reserve_amount) FILTER (bucket = 1))::DECIMAL(29, 4) AS medical,
       (sum(reserve_amount) FILTER (bucket = 2))::DECIMAL(29, 4) AS td,
       (sum(reserve_amount) FILTER (bucket = 3))::DECIMAL(29, 4) AS pd,
       (sum(reserve_amount) FILTER (bucket = 4))::DECIMAL(29, 4) AS rehab,
       (sum(reserve_amount) FILTER (bucket = 5))::DECIMAL(29, 4) AS expense
FROM bucketed
GROUP BY ALL
