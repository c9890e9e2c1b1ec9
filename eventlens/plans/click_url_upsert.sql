-- Per user, the newest write among the snapshot and the clicks.
WITH w AS (
  SELECT "user", url, click_id, updated_at FROM url_snapshot
  UNION ALL
  SELECT "user", url, click_id, CAST(NULL AS TIMESTAMPTZ) FROM click_events WHERE "user" IS NOT NULL
)
SELECT "user", url, click_id FROM w
QUALIFY row_number() OVER (PARTITION BY "user"
                           ORDER BY click_id DESC NULLS LAST, updated_at DESC NULLS LAST, url DESC NULLS LAST) = 1
