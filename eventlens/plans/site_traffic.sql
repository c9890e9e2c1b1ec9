-- Page views and distinct users in every one-hour window sliding by five minutes.
WITH split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
typed AS (
  SELECT line_no, f, CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                     THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
),
records AS (
  SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[4] AS behavior, secs
  FROM typed WHERE len(f) >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854
),
spread AS (
  SELECT CAST(floor(secs / 300.0) AS BIGINT) - i AS pane, user_id
  FROM records, range(12) AS g(i) WHERE behavior = 'pv'
)
SELECT make_timestamp(pane * 300000000) AS window_start,
       make_timestamp(pane * 300000000 + 3600000000) AS window_end,
       count(*) AS views, count(DISTINCT user_id) AS visitors
FROM spread
WHERE pane BETWEEN -30744573456 AND 30744573444
GROUP BY pane
