WITH publishes AS (
    SELECT * FROM reserving_tool
    WHERE is_published AND claim_number IS NOT NULL AND entered_on IS NOT NULL
),
counts AS (SELECT claim_number, count(*) AS publish_count FROM publishes GROUP BY ALL)
SELECT * FROM counts WHERE publish_count > (SELECT avg(publish_count) FROM counts)
