-- Three notices per record and one firing per distinct key and time.
WITH s AS (
  SELECT line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM keyed_time_lines
),
r AS (
  SELECT line_id, f[1] AS key, try_cast(f[2] AS BIGINT) AS t
  FROM s
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL
)
SELECT k.kind, r.line_id, r.key, r.t FROM r, (VALUES ('arrival'), ('key'), ('timer_set')) AS k(kind)
UNION ALL
SELECT DISTINCT 'timer_fired', CAST(NULL AS BIGINT), key, t FROM r
