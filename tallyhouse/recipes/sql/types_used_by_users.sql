SELECT DISTINCT entered_by, reserve_type_id FROM reserve
