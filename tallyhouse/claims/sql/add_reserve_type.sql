WITH types AS (
    SELECT code_id AS reserve_type_id, flag, code, description, parent_id
    FROM claim_codes
    WHERE kind = 'reserve_type'
)
SELECT * FROM types
UNION ALL
SELECT coalesce(max(reserve_type_id), 0) + 1, 1, '', 'fatality misc', 10 FROM types
