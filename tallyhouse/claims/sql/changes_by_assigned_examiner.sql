WITH assignments AS (
    SELECT pk AS claim_id, new_value AS examiner, entry_date AS assigned_date
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
      AND pk IS NOT NULL AND entry_date IS NOT NULL
),
instants AS (
    SELECT claim_id, assigned_date, max(examiner) AS examiner FROM assignments GROUP BY ALL
),
changes AS (
    SELECT reserve_id, claim_id, entered_on, entered_by
    FROM reserve
    JOIN claimant USING (claimant_id)
)
SELECT c.reserve_id, c.claim_id, i.examiner AS assigned_examiner,
       coalesce(c.entered_by = i.examiner, false) AS entered_by_examiner
FROM changes c
ASOF LEFT JOIN instants i ON i.claim_id = c.claim_id AND c.entered_on >= i.assigned_date
