-- Timer chain per channel: each timer is due 10 s after the first sample at or
-- after the previous due time; totals cover all samples before the due time.
WITH RECURSIVE r AS (
  SELECT DISTINCT sample_id, channel AS k, ts_ms AS t, CAST(value AS BIGINT) AS v
  FROM int_samples WHERE value IS NOT NULL
),
f AS (
  SELECT k, min(t) + 10000 AS due FROM r GROUP BY k
  UNION ALL
  SELECT f.k, min(r.t) + 10000 FROM f JOIN r ON r.k = f.k AND r.t >= f.due GROUP BY f.k
)
SELECT f.k AS channel, due AS due_ms, CAST(sum(v) AS BIGINT) AS total, count(*) AS n,
       CAST(sum(v) AS DOUBLE) / count(*) AS avg
FROM f JOIN r ON r.k = f.k AND r.t < f.due GROUP BY 1, 2
