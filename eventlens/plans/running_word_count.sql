-- The count so far of each word at every occurrence, in (line_id, pos) order.
WITH w AS (
  SELECT line_id,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM word_lines
),
t AS (
  SELECT line_id, CAST(unnest(range(len(words))) AS INTEGER) AS pos, unnest(words) AS word FROM w
)
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM t
