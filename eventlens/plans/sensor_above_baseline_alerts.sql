-- Alerts 1 s after every reading strictly above the sensor's first reading.
WITH s AS (
  SELECT DISTINCT reading_id, sensor_id, temperature, ts_ms FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
b AS (
  SELECT *, first_value(temperature) OVER (PARTITION BY sensor_id ORDER BY ts_ms, reading_id) AS base FROM s
)
SELECT DISTINCT sensor_id, ts_ms + 1000 AS alert_ms FROM b WHERE temperature > base
