-- Each user's running click count at every distinct click.
WITH c AS (SELECT DISTINCT click_id, "user" FROM click_events WHERE "user" IS NOT NULL)
SELECT click_id, "user", count(*) OVER (PARTITION BY "user" ORDER BY click_id) AS n FROM c
