-- Visits: each user's clicks, split where half an hour passes without one.
WITH c AS (SELECT DISTINCT click_id, "user", url, ts_ms FROM click_events WHERE "user" IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN CAST(ts_ms AS HUGEINT) - lag(ts_ms) OVER w < 1800000 THEN 0 ELSE 1 END AS is_start
  FROM c WINDOW w AS (PARTITION BY "user" ORDER BY ts_ms, click_id)
),
numbered AS (SELECT *, sum(is_start) OVER (PARTITION BY "user" ORDER BY ts_ms, click_id) AS visit FROM marked)
SELECT DISTINCT "user", min(ts_ms) OVER v AS start_ms, max(ts_ms) OVER v AS end_ms, count(*) OVER v AS clicks,
       first_value(url) OVER v AS entry_url, last_value(url) OVER v AS exit_url
FROM numbered
WINDOW v AS (PARTITION BY "user", visit ORDER BY ts_ms, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
