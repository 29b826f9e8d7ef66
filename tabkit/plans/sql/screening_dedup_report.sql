-- The survey's scalar answers with each response id counted once.
WITH marked AS (
  SELECT *, (response_id IS NOT NULL AND submitted_at IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND clinic IS NOT NULL AND contact IS NOT NULL AND heart_failure IS NOT NULL AND hypertension IS NOT NULL AND coronary IS NOT NULL AND cancer IS NOT NULL AND diabetes IS NOT NULL AND hiv IS NOT NULL AND fever IS NOT NULL AND sore_throat IS NOT NULL AND headache IS NOT NULL AND cough IS NOT NULL AND short_breath IS NOT NULL AND diarrhea IS NOT NULL AND travelled IS NOT NULL) AS ok FROM (SELECT DISTINCT * FROM screening_responses)
)
SELECT CAST(count(*) AS BIGINT) AS loaded_rows,
       CAST(count(*) - count(*) FILTER (WHERE ok) AS BIGINT) AS removed_rows,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS clean_rows,
       CAST(21 AS INTEGER) AS clean_columns,
       CAST(count(*) FILTER (WHERE ok AND contact = 'Si') AS BIGINT) AS contact_count,
       CAST(count(*) FILTER (WHERE ok AND (heart_failure = 'Si' OR hypertension = 'Si' OR coronary = 'Si'
                                            OR cancer = 'Si' OR diabetes = 'Si' OR hiv = 'Si')) AS BIGINT) AS risk_people,
       CAST(count(*) FILTER (WHERE ok AND (fever = 'Si' OR sore_throat = 'Si' OR headache = 'Si'
                                            OR cough = 'Si' OR short_breath = 'Si' OR diarrhea = 'Si')) AS BIGINT) AS symptom_people,
       CAST(count(*) FILTER (WHERE ok AND travelled = 'Si') AS BIGINT) AS travellers,
       avg(age) FILTER (WHERE ok AND diabetes = 'Si' AND sex = 'F') AS diabetic_women_mean_age
FROM marked
