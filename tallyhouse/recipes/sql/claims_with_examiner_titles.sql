SELECT claim_id, examiner_code, title FROM claim LEFT JOIN staff ON user_name = examiner_code
