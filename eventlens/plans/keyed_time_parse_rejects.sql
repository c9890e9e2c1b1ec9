-- Lines that do not parse as 'key millis', with the failed check.
WITH s AS (
  SELECT line_id, line, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM keyed_time_lines
),
c AS (
  SELECT line_id, line,
         CASE WHEN len(f) < 2 THEN 'fields'
              WHEN regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL THEN NULL
              ELSE 'time' END AS reason
  FROM s
)
SELECT line_id, line, reason FROM c WHERE reason IS NOT NULL
