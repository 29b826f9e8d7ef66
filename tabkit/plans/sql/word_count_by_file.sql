-- Occurrences of every token per file.
WITH toks AS (
  SELECT line_id, file_id,
         CASE WHEN strpos(l, ' ') = 0 THEN [l]
              WHEN rtrim(l, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(l, ' '), ' ') END AS t
  FROM (SELECT line_id, file_id, regexp_replace(line, '\r$', '') AS l FROM text_lines)
), words AS (SELECT line_id, file_id, unnest(t) AS word FROM toks)
SELECT file_id, word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY file_id, word
