WITH held (key_name, key_value) AS (
    SELECT 'claimant.claimant_id', claimant_id::VARCHAR FROM claimant
    UNION ALL SELECT 'claim.claim_number', claim_number FROM claim
    UNION ALL SELECT 'accounts.username', username FROM accounts
    UNION ALL SELECT 'activity.event_id', event_id::VARCHAR FROM activity
    UNION ALL SELECT 'likes', user_id || ':' || photo_id FROM activity WHERE kind = 'like'
)
SELECT key_name, key_value, count(*) AS row_count
FROM held
GROUP BY key_name, key_value
HAVING row_count > 1 OR key_value IS NULL
