WITH assignments AS (
    SELECT pk AS claim_id, new_value AS examiner, entry_date AS assigned_date
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
      AND pk IS NOT NULL AND entry_date IS NOT NULL
),
candidates AS (
    SELECT DISTINCT claim_id, examiner
    FROM assignments
    QUALIFY assigned_date = max(assigned_date) OVER (PARTITION BY claim_id)
),
verdicts AS (
    SELECT claim_id, count(*) AS choices, max(examiner) AS named FROM candidates GROUP BY ALL
)
SELECT claim_id, claim_number, if(choices = 1, named, c.examiner_code) AS examiner_code, opened_on,
       CASE
           WHEN choices IS NULL THEN 'no_entry'
           WHEN choices > 1 THEN 'conflict'
           WHEN named IS NOT DISTINCT FROM c.examiner_code THEN 'same'
           ELSE 'updated'
       END AS outcome
FROM claim c
LEFT JOIN verdicts USING (claim_id)
