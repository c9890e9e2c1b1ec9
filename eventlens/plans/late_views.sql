-- Page views strictly below the watermark (largest earlier view time minus 1 ms).
WITH split_lines AS (
  SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM behavior_lines
),
typed AS (
  SELECT line_no, line, f, CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                           THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
),
records AS (
  SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
         secs, make_timestamp(secs * 1000000) AS ts
  FROM typed WHERE len(f) >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854
),
views AS (
  SELECT line_no, item_id, ts, secs * 1000 AS ms,
         max(secs * 1000) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM records WHERE behavior = 'pv'
)
SELECT line_no, item_id, ts, make_timestamp((prev_max - 1) * 1000) AS watermark
FROM views WHERE ms < prev_max - 1
