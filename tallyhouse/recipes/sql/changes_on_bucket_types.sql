SELECT reserve_id, reserve_type_id, reserve_amount
FROM reserve
WHERE reserve_type_id BETWEEN 1 AND 5
