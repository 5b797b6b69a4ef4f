WITH assignments AS (
    SELECT pk AS claim_id, new_value AS examiner, entry_date AS assigned_date
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
      AND pk IS NOT NULL AND entry_date IS NOT NULL
)
SELECT claim_id, examiner AS current_examiner, assigned_date
FROM assignments
QUALIFY assigned_date = max(assigned_date) OVER (PARTITION BY claim_id)
ORDER BY claim_id
