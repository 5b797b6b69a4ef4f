WITH assignments AS (
    SELECT pk AS claim_id, new_value AS examiner, entry_date AS assigned_date
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
      AND pk IS NOT NULL AND entry_date IS NOT NULL
),
instants AS (
    SELECT claim_id, assigned_date, max(examiner) AS examiner FROM assignments GROUP BY ALL
),
handovers AS (
    SELECT *
    FROM instants
    WINDOW in_time AS (PARTITION BY claim_id ORDER BY assigned_date)
    QUALIFY row_number() OVER in_time = 1 OR examiner IS DISTINCT FROM lag(examiner) OVER in_time
)
SELECT claim_id, examiner AS examiner_code, assigned_date AS valid_from,
       lead(assigned_date) OVER (PARTITION BY claim_id ORDER BY assigned_date) AS valid_to
FROM handovers
