-- The hundred most frequent tokens, ties by word.
WITH toks AS (
  SELECT line_id, file_id,
         CASE WHEN strpos(l, ' ') = 0 THEN [l]
              WHEN rtrim(l, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(l, ' '), ' ') END AS t
  FROM (SELECT line_id, file_id, regexp_replace(line, '\r$', '') AS l FROM text_lines)
), words AS (SELECT line_id, file_id, unnest(t) AS word FROM toks),
counts AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 100
