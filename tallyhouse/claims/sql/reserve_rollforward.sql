WITH changes AS (
    SELECT claim_id, date_trunc('month', entered_on)::DATE AS month,
           sum(coalesce(reserve_amount, 0)) AS amount
    FROM reserve
    JOIN claimant USING (claimant_id)
    WHERE entered_on IS NOT NULL AND claim_id IS NOT NULL
    GROUP BY ALL
),
holders AS (
    SELECT pk AS claim_id, date_trunc('month', entry_date)::DATE AS month, new_value AS holder
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'examinercode'
      AND pk IS NOT NULL AND entry_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, month ORDER BY entry_date DESC, new_value DESC NULLS LAST
    ) = 1
),
handovers AS (
    SELECT *, lag(holder) OVER (PARTITION BY claim_id ORDER BY month) AS former
    FROM holders
    QUALIFY holder IS DISTINCT FROM former
),
transfers AS (
    SELECT h.claim_id, h.month, holder, former, sum(amount) AS carried
    FROM handovers h
    JOIN changes c ON c.claim_id = h.claim_id AND c.month < h.month
    GROUP BY ALL
),
movements AS (
    SELECT holder AS examiner_code, c.month, amount AS booked, 0 AS gained, 0 AS lost
    FROM changes c
    ASOF LEFT JOIN holders h ON h.claim_id = c.claim_id AND c.month >= h.month
    UNION ALL
    SELECT holder, month, 0, carried, 0 FROM transfers
    UNION ALL
    SELECT former, month, 0, 0, carried FROM transfers
),
months AS (
    SELECT examiner_code, month, sum(booked) AS booked, sum(gained) AS gained, sum(lost) AS lost,
           sum(booked + gained - lost) AS net
    FROM movements
    GROUP BY ALL
)
SELECT examiner_code, month, (sum(net) OVER so_far - net)::DECIMAL(29, 4) AS opening_balance,
       booked::DECIMAL(29, 4) AS booked, gained::DECIMAL(29, 4) AS transferred_in,
       lost::DECIMAL(29, 4) AS transferred_out,
       (sum(net) OVER so_far)::DECIMAL(29, 4) AS closing_balance
FROM months
WINDOW so_far AS (PARTITION BY examiner_code ORDER BY month)
