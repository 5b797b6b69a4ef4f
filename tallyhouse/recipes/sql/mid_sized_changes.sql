SELECT reserve_id, reserve_type_id, reserve_amount
FROM reserve
WHERE reserve_amount >= 100 AND reserve_amount < 10000 AND reserve_type_id <> 1
