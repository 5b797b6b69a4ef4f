SELECT changes, count(*) AS claimants
FROM (SELECT count(*) AS changes FROM reserve WHERE claimant_id IS NOT NULL GROUP BY claimant_id)
GROUP BY changes
