WITH bucketed AS (
    SELECT r.*, if(t.parent_id BETWEEN 1 AND 5, t.parent_id, t.code_id)::INTEGER AS bucket
    FROM reserve r
    JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
    WHERE t.parent_id BETWEEN 1 AND 5 OR t.code_id BETWEEN 1 AND 5
),
cells AS (
    SELECT bucket, year(opened_on)::INTEGER AS opened_year,
           (year(entered_on) - year(opened_on))::INTEGER AS development_year,
           coalesce(sum(reserve_amount), 0)::DECIMAL(29, 4) AS change_amount
    FROM bucketed
    JOIN claimant USING (claimant_id)
    JOIN claim USING (claim_id)
    WHERE entered_on IS NOT NULL AND opened_on IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(change_amount) OVER (
           PARTITION BY bucket, opened_year ORDER BY development_year
       )::DECIMAL(29, 4) AS cumulative_amount
FROM cells
