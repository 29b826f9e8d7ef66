-- Lines, tokens and distinct tokens over all files.
WITH toks AS (
  SELECT line_id, file_id,
         CASE WHEN strpos(l, ' ') = 0 THEN [l]
              WHEN rtrim(l, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(l, ' '), ' ') END AS t
  FROM (SELECT line_id, file_id, regexp_replace(line, '\r$', '') AS l FROM text_lines)
), words AS (SELECT line_id, file_id, unnest(t) AS word FROM toks)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM text_lines) AS lines,
       CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM words
