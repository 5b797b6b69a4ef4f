SELECT o.description AS office_desc, r.*
FROM reserve r
JOIN staff s ON s.user_name = r.entered_by
JOIN claim_codes o ON o.kind = 'office' AND o.code_id = s.office_id
WHERE lower(rtrim(o.description, ' ')) = 'san francisco'
