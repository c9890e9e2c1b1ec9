-- Valid behaviour records: split at commas, trailing empty fields dropped,
-- at least five fields, fifth an optional sign and ASCII digits whose value
-- in microseconds fits 64 bits.
WITH split_lines AS (
  SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM behavior_lines
),
typed AS (
  SELECT line_no, f, len(f) AS nf,
         CASE WHEN len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
              THEN try_cast(f[5] AS BIGINT) END AS secs
  FROM split_lines
)
SELECT line_no, f[1] AS user_id, f[2] AS item_id, f[3] AS category_id, f[4] AS behavior,
       make_timestamp(secs * 1000000) AS ts
FROM typed
WHERE nf >= 5 AND secs BETWEEN -9223372036854 AND 9223372036854
