SELECT claimant_id, claim_number, o.description AS office_desc,
       ty.description AS claimant_type_desc, st.description AS claim_status_desc
FROM claimant
JOIN claim USING (claim_id)
JOIN staff ON user_name = examiner_code
JOIN claim_codes o ON o.kind = 'office' AND o.code_id = office_id
LEFT JOIN claim_codes ty ON ty.kind = 'claimant_type' AND ty.code_id = claimant_type_id
LEFT JOIN claim_codes st ON st.kind = 'claim_status' AND st.code_id = claim_status_id
