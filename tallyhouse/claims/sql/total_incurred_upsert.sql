SELECT claimant_id, sum(reserve_amount)::DECIMAL(29, 4) AS total_incurred_amount,
       count(*) AS change_count, max(entered_on) AS last_entered_on
FROM reserve
WHERE claimant_id IS NOT NULL
GROUP BY ALL
