SELECT claim_id, claim_number, examiner_code, count(*) AS entries, max(entry_date) AS last_assigned
FROM claim
JOIN claim_log ON pk = claim_id AND new_value = examiner_code
    AND lower(rtrim(field_name, ' ')) = 'examinercode' AND entry_date IS NOT NULL
GROUP BY ALL
