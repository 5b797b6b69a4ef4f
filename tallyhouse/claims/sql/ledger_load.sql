SELECT date_trunc('month', r.entered_on)::DATE AS entry_month,
       CASE
           WHEN r.claimant_id IS NOT NULL AND p.claimant_id IS NULL THEN 'unknown_claimant'
           WHEN r.reserve_type_id IS NOT NULL AND t.code_id IS NULL THEN 'unknown_type'
           WHEN r.entered_by IS NOT NULL AND s.user_name IS NULL THEN 'unknown_user'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS row_count, sum(r.reserve_amount)::DECIMAL(29, 4) AS amount_total
FROM reserve r
LEFT JOIN claimant p ON p.claimant_id = r.claimant_id
LEFT JOIN claim_codes t ON t.kind = 'reserve_type' AND t.code_id = r.reserve_type_id
LEFT JOIN staff s ON s.user_name = r.entered_by
GROUP BY ALL
