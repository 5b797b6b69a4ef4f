SELECT entered_by, count(*) AS changes, count(*) / (SELECT count(*) FROM reserve) AS share
FROM reserve
GROUP BY entered_by
