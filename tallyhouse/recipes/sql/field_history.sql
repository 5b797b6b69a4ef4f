SELECT * FROM claim_log WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
