SELECT claim_number, min(entered_on) AS first_publish_date, max(entered_on) AS last_publish_date,
       (max(entered_on)::DATE - min(entered_on)::DATE)::INTEGER AS difference
FROM reserving_tool
WHERE is_published AND claim_number IS NOT NULL
GROUP BY claim_number
ORDER BY difference DESC NULLS LAST
