WITH minors AS (SELECT id FROM accounts WHERE age < 18),
their_photos AS (SELECT id FROM photos WHERE user_id IN (FROM minors))
SELECT 'accounts' AS table_name, id AS row_id FROM minors
UNION
SELECT 'photos', id FROM their_photos
UNION
SELECT 'activity', event_id
FROM activity
WHERE user_id IN (FROM minors) OR followee_id IN (FROM minors) OR photo_id IN (FROM their_photos)
