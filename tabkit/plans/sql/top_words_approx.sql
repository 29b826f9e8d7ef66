-- Tokens holding at least 0.1% of all tokens, with their exact counts.
WITH toks AS (
  SELECT line_id, file_id,
         CASE WHEN strpos(l, ' ') = 0 THEN [l]
              WHEN rtrim(l, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(l, ' '), ' ') END AS t
  FROM (SELECT line_id, file_id, regexp_replace(line, '\r$', '') AS l FROM text_lines)
), words AS (SELECT line_id, file_id, unnest(t) AS word FROM toks),
counts AS (SELECT word, count(*) AS c FROM words GROUP BY word)
SELECT word, CAST(c AS BIGINT) AS estimate FROM counts WHERE c >= 0.001 * (SELECT sum(c) FROM counts)
