-- Nulls per column of the survey table, in table order.
WITH counts AS (
  SELECT count(*) AS rows,
         [count(*) - count(response_id), count(*) - count(submitted_at), count(*) - count(received_at),
          count(*) - count(name), count(*) - count(age), count(*) - count(sex), count(*) - count(clinic),
          count(*) - count(contact), count(*) - count(heart_failure), count(*) - count(hypertension),
          count(*) - count(coronary), count(*) - count(cancer), count(*) - count(diabetes), count(*) - count(hiv),
          count(*) - count(fever), count(*) - count(sore_throat), count(*) - count(headache), count(*) - count(cough),
          count(*) - count(short_breath), count(*) - count(diarrhea), count(*) - count(travelled)] AS n
  FROM screening_responses
),
names AS (
  SELECT * FROM (VALUES
    (1, 'response_id'), (2, 'submitted_at'), (3, 'received_at'), (4, 'name'), (5, 'age'), (6, 'sex'),
    (7, 'clinic'), (8, 'contact'), (9, 'heart_failure'), (10, 'hypertension'), (11, 'coronary'),
    (12, 'cancer'), (13, 'diabetes'), (14, 'hiv'), (15, 'fever'), (16, 'sore_throat'), (17, 'headache'),
    (18, 'cough'), (19, 'short_breath'), (20, 'diarrhea'), (21, 'travelled')) v(position, column_name)
)
SELECT CAST(names.position AS INTEGER) AS position, names.column_name,
       CAST(counts.n[names.position] AS BIGINT) AS nulls, CAST(counts.rows AS BIGINT) AS rows
FROM names, counts
