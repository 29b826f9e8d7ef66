-- Every word of every file, how often it occurs and on which lines.
WITH words AS (
  SELECT file_id, line_no, unnest(regexp_extract_all(lower(nfc_normalize(line)), '[\p{L}\p{M}]+')) AS word FROM text_lines
)
SELECT word, file_id, count(*) AS count, list_sort(list_distinct(list(line_no))) AS lines FROM words GROUP BY word, file_id
