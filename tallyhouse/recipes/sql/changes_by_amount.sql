SELECT reserve_id, reserve_amount FROM reserve ORDER BY reserve_amount DESC NULLS LAST, reserve_id
