SELECT * FROM reserve WHERE reserve_amount IS DISTINCT FROM 0
