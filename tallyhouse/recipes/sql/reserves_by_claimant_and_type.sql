SELECT claimant_id, reserve_type_id, sum(reserve_amount)::DECIMAL(29, 4) AS total_amount
FROM reserve
GROUP BY ALL
