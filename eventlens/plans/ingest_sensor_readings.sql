-- One row per reading id that has a sensor and a time, with its time as a timestamp.
SELECT DISTINCT reading_id, sensor_id, temperature, ts_ms, make_timestamp(ts_ms * 1000) AS ts
FROM sensor_readings WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL
