WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
),
assignments AS (
    SELECT pk AS claim_id, new_value AS examiner, entry_date AS assigned_date
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
      AND pk IS NOT NULL AND entry_date IS NOT NULL
)
SELECT c.claim_id, c.claim_number,
       (SELECT max(entered_on) FROM publishes p
        WHERE p.claim_number = c.claim_number AND entered_on < DATE '2019-01-02')
           AS last_published_date,
       (SELECT max(assigned_date) FROM assignments a
        WHERE a.claim_id = c.claim_id AND assigned_date < DATE '2019-01-02')
           AS examiner_assigned_date
FROM claim c
