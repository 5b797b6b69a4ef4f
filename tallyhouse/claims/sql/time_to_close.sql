WITH closings AS (
    SELECT pk, entry_date::DATE AS closed_on
    FROM claim_log
    WHERE lower(rtrim(field_name, ' ')) = 'claimstatusid' AND new_value IN ('3', '4')
      AND entry_date::DATE <= DATE '2019-12-31'
),
durations AS (
    SELECT office_id, min(closed_on) IS NOT NULL AS is_closed,
           (coalesce(min(closed_on), DATE '2019-12-31') - opened_on::DATE)::INTEGER AS days_open
    FROM claim
    LEFT JOIN staff ON user_name = examiner_code
    LEFT JOIN closings ON pk = claim_id AND closed_on >= opened_on::DATE
    WHERE opened_on::DATE <= DATE '2019-12-31'
    GROUP BY claim_id, office_id, opened_on
),
counts AS (
    SELECT office_id, days_open,
           sum(count(*)) OVER (PARTITION BY office_id ORDER BY days_open DESC)::BIGINT AS at_risk,
           count(*) FILTER (is_closed) AS closed_count,
           count(*) FILTER (NOT is_closed) AS censored_count
    FROM durations
    GROUP BY office_id, days_open
)
SELECT *, product(1 - closed_count / at_risk) OVER (PARTITION BY office_id ORDER BY days_open)
           AS open_share
FROM counts
