WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
),
milestones AS (
    SELECT claim_number, 'opened' AS milestone, opened_on::DATE AS reached_on FROM claim
    UNION ALL
    SELECT claim_number, 'published', entered_on::DATE FROM publishes
)
SELECT * FROM milestones WHERE coalesce(length(claim_number), 0) <= 30
