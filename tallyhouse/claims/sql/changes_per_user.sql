SELECT r.entered_by, count(*) AS reserve_changes
FROM reserve r
JOIN staff s ON s.user_name = r.entered_by
JOIN claim_codes o ON o.kind = 'office' AND o.code_id = s.office_id
WHERE o.code_id = 1
GROUP BY ALL
