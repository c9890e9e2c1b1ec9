-- Occurrences of each distinct word over all lines.
WITH w AS (
  SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM word_lines
),
t AS (SELECT unnest(words) AS word FROM w)
SELECT word, count(*) AS n FROM t GROUP BY word
