-- One row per token with its 0-based position in the line.
WITH toks AS (
  SELECT line_id, file_id,
         CASE WHEN strpos(l, ' ') = 0 THEN [l]
              WHEN rtrim(l, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(l, ' '), ' ') END AS t
  FROM (SELECT line_id, file_id, regexp_replace(line, '\r$', '') AS l FROM text_lines)
)
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position, unnest(t) AS token FROM toks
