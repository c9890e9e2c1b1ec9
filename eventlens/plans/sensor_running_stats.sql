-- Per-sensor running count, average, minimum and maximum in (ts_ms, reading_id) order.
WITH s AS (
  SELECT DISTINCT reading_id, sensor_id, temperature, ts_ms FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT reading_id, sensor_id, count(*) OVER w AS n, avg(temperature) OVER w AS avg_temp,
       min(temperature) OVER w AS min_temp, max(temperature) OVER w AS max_temp
FROM s WINDOW w AS (PARTITION BY sensor_id ORDER BY ts_ms, reading_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
