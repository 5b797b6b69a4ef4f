SELECT reserve_type_id, count(*) AS row_count
FROM reserve
ANTI JOIN (FROM claim_codes WHERE kind = 'reserve_type') ON code_id = reserve_type_id
WHERE reserve_type_id IS NOT NULL
GROUP BY ALL
