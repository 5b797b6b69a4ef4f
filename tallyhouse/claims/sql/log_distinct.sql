SELECT DISTINCT pk, field_name, new_value, entry_date FROM claim_log
