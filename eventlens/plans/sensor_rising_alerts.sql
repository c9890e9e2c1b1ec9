-- Walk each sensor's readings: a rise with no timer pending sets one 1 s later,
-- a drop cancels it, a due timer fires before the reading at or after its time.
WITH RECURSIVE s AS (
  SELECT DISTINCT reading_id, sensor_id, temperature, ts_ms FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
r AS (
  SELECT sensor_id AS k, ts_ms AS t, temperature AS v, lag(temperature) OVER w AS prev,
         row_number() OVER w AS n, lead(ts_ms) OVER w AS next_t
  FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, reading_id)
),
walk AS (
  SELECT k, n, next_t, CAST(NULL AS BIGINT) AS due FROM r WHERE n = 1
  UNION ALL
  SELECT r.k, r.n, r.next_t,
         CASE WHEN r.v < r.prev THEN NULL
              WHEN walk.due IS NOT NULL AND walk.due > r.t THEN walk.due
              WHEN r.v > r.prev THEN r.t + 1000
              ELSE NULL END
  FROM walk JOIN r ON r.k = walk.k AND r.n = walk.n + 1
)
SELECT k AS sensor_id, due AS alert_ms FROM walk WHERE due IS NOT NULL AND due <= coalesce(next_t, due)
