-- One row per distinct timed reading, late when strictly below the global watermark.
WITH s AS (SELECT DISTINCT reading_id, ts_ms FROM sensor_readings WHERE ts_ms IS NOT NULL)
SELECT reading_id, ts_ms,
       coalesce(ts_ms < max(ts_ms) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1, false) AS is_late
FROM s
