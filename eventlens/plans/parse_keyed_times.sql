-- Valid 'key millis' lines: split at single spaces, trailing empty fields
-- dropped, second field an optional sign and ASCII digits fitting 64 bits.
WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM keyed_time_lines
)
SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS ts_ms
FROM s
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
