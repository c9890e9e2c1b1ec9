-- Timer chain per sensor with a 10 s delay; averages over all readings before the due time.
WITH RECURSIVE r AS (
  SELECT DISTINCT reading_id, sensor_id AS k, ts_ms AS t, temperature AS v FROM sensor_readings
  WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
),
f AS (
  SELECT k, min(t) + 10000 AS due FROM r GROUP BY k
  UNION ALL
  SELECT f.k, min(r.t) + 10000 FROM f JOIN r ON r.k = f.k AND r.t >= f.due GROUP BY f.k
)
SELECT f.k AS sensor_id, due AS due_ms, count(*) AS n, avg(v) AS avg_temp
FROM f JOIN r ON r.k = f.k AND r.t < f.due GROUP BY 1, 2
