-- The three items most often viewed directly after each item.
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
steps AS (
  SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY secs, line_no) AS next_item_id
  FROM records WHERE behavior = 'pv'
),
counts AS (
  SELECT item_id, next_item_id, count(*) AS times FROM steps WHERE next_item_id <> item_id GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY times DESC, next_item_id) AS INTEGER) AS rank,
       next_item_id, times
FROM counts QUALIFY rank <= 3
