-- The hundred pairs of neighbouring words with the highest log-likelihood ratio.
WITH words AS (
  SELECT regexp_extract_all(lower(nfc_normalize(line)), '[\p{L}\p{M}]+') AS w FROM text_lines
), pairs AS (
  SELECT w[i] AS first, w[i + 1] AS second, count(*) AS n
  FROM (SELECT w, unnest(range(1, len(w))) AS i FROM words) GROUP BY ALL
), margins AS (
  SELECT *, sum(n) OVER (PARTITION BY first) AS a, sum(n) OVER (PARTITION BY second) AS b, sum(n) OVER () AS total FROM pairs
), cells AS (
  SELECT first, second, n, a * b / total AS expected, total,
         [[n, a, b], [a - n, a, total - b], [b - n, total - a, b], [total - a - b + n, total - a, total - b]] AS cells
  FROM margins WHERE n >= 5 AND n > a * b / total
), scored AS (
  SELECT first, second, n, expected,
         round(2 * list_sum([CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * total / (c[2]::DOUBLE * c[3])) ELSE 0 END FOR c IN cells]), 3) AS score
  FROM cells
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first, second) AS INTEGER) AS rank, first, second, n AS count, expected, score
FROM scored QUALIFY rank <= 100
