SELECT first(o.description ORDER BY o.code_id) AS office, count(s.user_name) AS user_count
FROM claim_codes o
LEFT JOIN staff s ON s.office_id = o.code_id
WHERE o.kind = 'office'
GROUP BY lower(rtrim(o.description, ' '))
ORDER BY user_count DESC
