-- The keys 'user' and 'url' hold the fields of the click with the greatest id.
WITH last AS (SELECT * FROM click_events ORDER BY click_id DESC LIMIT 1)
SELECT 'user' AS key, "user" AS value FROM last
UNION ALL
SELECT 'url', url FROM last
