-- Every delivered reading as its display string: the shortest decimal that reads
-- back as the temperature, NaN as NaN and nulls as the word null.
SELECT reading_id,
       'SensorReading{sensorId=''' || coalesce(sensor_id, 'null') || ''', temperature='
       || CASE WHEN temperature IS NULL THEN 'null'
               WHEN isnan(temperature) THEN 'NaN'
               ELSE CAST(temperature AS VARCHAR) END || '}' AS text
FROM sensor_readings
