WITH unmatched (child_column, missing_value) AS (
    SELECT 'reserve.claimant_id', c.claimant_id::VARCHAR
    FROM reserve c ANTI JOIN claimant p ON p.claimant_id = c.claimant_id
    UNION ALL
    SELECT 'reserve.entered_by', c.entered_by::VARCHAR
    FROM reserve c ANTI JOIN staff p ON p.user_name = c.entered_by
    UNION ALL
    SELECT 'claimant.claim_id', c.claim_id::VARCHAR
    FROM claimant c ANTI JOIN claim p ON p.claim_id = c.claim_id
    UNION ALL
    SELECT 'claim_log.pk', c.pk::VARCHAR
    FROM claim_log c ANTI JOIN claim p ON p.claim_id = c.pk
    UNION ALL
    SELECT 'reserving_tool.claim_number', c.claim_number::VARCHAR
    FROM reserving_tool c ANTI JOIN claim p ON p.claim_number = c.claim_number
    UNION ALL
    SELECT 'claim.examiner_code', c.examiner_code::VARCHAR
    FROM claim c ANTI JOIN staff p ON p.user_name = c.examiner_code
    UNION ALL
    SELECT 'photos.user_id', c.user_id::VARCHAR
    FROM photos c ANTI JOIN accounts p ON p.id = c.user_id
    UNION ALL
    SELECT 'activity.user_id', c.user_id::VARCHAR
    FROM activity c ANTI JOIN accounts p ON p.id = c.user_id
    UNION ALL
    SELECT 'activity.followee_id', c.followee_id::VARCHAR
    FROM activity c ANTI JOIN accounts p ON p.id = c.followee_id
    UNION ALL
    SELECT 'activity.photo_id', c.photo_id::VARCHAR
    FROM activity c ANTI JOIN photos p ON p.id = c.photo_id
    UNION ALL
    SELECT 'activity.series_id', c.series_id::VARCHAR
    FROM activity c ANTI JOIN series p ON p.id = c.series_id
)
SELECT child_column, missing_value, count(*) AS row_count
FROM unmatched
WHERE missing_value IS NOT NULL
GROUP BY ALL
