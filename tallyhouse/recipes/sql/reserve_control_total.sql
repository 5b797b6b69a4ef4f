SELECT count(*) AS change_count, sum(reserve_amount)::DECIMAL(29, 4) AS total_amount FROM reserve
