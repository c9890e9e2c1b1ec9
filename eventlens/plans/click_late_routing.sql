-- One row per distinct click, late when strictly below the watermark.
WITH c AS (SELECT DISTINCT click_id, ts_ms FROM click_events)
SELECT click_id, ts_ms,
       coalesce(ts_ms < max(ts_ms) OVER (ORDER BY click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1, false) AS is_late
FROM c
