-- Three most-viewed items per one-hour window sliding by five minutes.
WITH split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM behavior_lines
),
typed AS (
  SELECT f, CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                 THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
),
views AS (
  SELECT f[2] AS item_id, secs * 1000 AS ts_ms
  FROM typed
  WHERE len(f) >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854 AND f[4] = 'pv'
),
counts AS (
  SELECT CAST(floor(ts_ms / 300000.0) AS BIGINT) - i AS start_pane, item_id, count(*) AS views
  FROM views, range(12) AS g(i)
  GROUP BY ALL
)
SELECT make_timestamp(start_pane * 300000000) AS window_start,
       make_timestamp(start_pane * 300000000 + 3600000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY start_pane ORDER BY views DESC, item_id) AS INTEGER) AS rank,
       item_id, views
FROM counts
QUALIFY rank <= 3
