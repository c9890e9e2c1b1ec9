-- The watermark before each valid line: largest earlier time minus 1 ms.
WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM keyed_time_lines
),
r AS (
  SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS ts_ms
  FROM s
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
)
SELECT line_id, key, ts_ms,
       max(ts_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS watermark_ms
FROM r
