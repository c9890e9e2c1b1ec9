-- Each sensor's usable reading with the greatest (ts_ms, reading_id).
WITH s AS (
  SELECT DISTINCT reading_id, sensor_id, temperature, ts_ms FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT sensor_id, reading_id, ts_ms, temperature FROM s
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms DESC, reading_id DESC) = 1
