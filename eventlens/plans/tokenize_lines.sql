-- Words at single spaces: a non-empty all-space line gives none; otherwise
-- trailing spaces are removed and every space splits.
WITH w AS (
  SELECT line_id,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM word_lines
)
SELECT line_id, CAST(unnest(range(len(words))) AS INTEGER) AS pos, unnest(words) AS word
FROM w
