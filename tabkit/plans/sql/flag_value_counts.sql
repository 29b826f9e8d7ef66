-- Rows per stored value of each yes/no column, null included.
WITH long AS (
  SELECT unnest([
    {'column_name': 'contact', 'value': contact}, {'column_name': 'heart_failure', 'value': heart_failure},
    {'column_name': 'hypertension', 'value': hypertension}, {'column_name': 'coronary', 'value': coronary},
    {'column_name': 'cancer', 'value': cancer}, {'column_name': 'diabetes', 'value': diabetes},
    {'column_name': 'hiv', 'value': hiv}, {'column_name': 'fever', 'value': fever},
    {'column_name': 'sore_throat', 'value': sore_throat}, {'column_name': 'headache', 'value': headache},
    {'column_name': 'cough', 'value': cough}, {'column_name': 'short_breath', 'value': short_breath},
    {'column_name': 'diarrhea', 'value': diarrhea}, {'column_name': 'travelled', 'value': travelled}
  ], recursive := true)
  FROM screening_responses
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM long GROUP BY column_name, value
