-- Lines, tokens and distinct tokens per file.
WITH toks AS (
  SELECT line_id, file_id,
         CASE WHEN strpos(l, ' ') = 0 THEN [l]
              WHEN rtrim(l, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(l, ' '), ' ') END AS t
  FROM (SELECT line_id, file_id, regexp_replace(line, '\r$', '') AS l FROM text_lines)
), words AS (SELECT line_id, file_id, unnest(t) AS word FROM toks),
lines AS (SELECT file_id, count(*) AS lines FROM text_lines GROUP BY file_id),
per_file AS (SELECT file_id, count(*) AS tokens, count(DISTINCT word) AS distinct_words FROM words GROUP BY file_id)
SELECT lines.file_id, CAST(lines.lines AS BIGINT) AS lines, CAST(coalesce(tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(distinct_words, 0) AS BIGINT) AS distinct_words
FROM lines LEFT JOIN per_file USING (file_id)
