-- Three most-viewed categories per sliding window.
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
counts AS (
  SELECT CAST(floor(secs * 1000 / 300000.0) AS BIGINT) - i AS sp, category_id, count(*) AS views
  FROM records, range(12) AS g(i) WHERE behavior = 'pv' GROUP BY ALL
)
SELECT make_timestamp(sp * 300000000) AS window_start,
       make_timestamp(sp * 300000000 + 3600000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY sp ORDER BY views DESC, category_id) AS INTEGER) AS rank,
       category_id, views
FROM counts QUALIFY rank <= 3
