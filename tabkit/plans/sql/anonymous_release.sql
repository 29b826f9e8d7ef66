-- Responses with as much detail as ten differently named people share.
WITH once AS (
  SELECT DISTINCT ON (response_id) * FROM screening_responses
  WHERE response_id IS NOT NULL AND submitted_at IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND clinic IS NOT NULL AND contact IS NOT NULL AND heart_failure IS NOT NULL AND hypertension IS NOT NULL AND coronary IS NOT NULL AND cancer IS NOT NULL AND diabetes IS NOT NULL AND hiv IS NOT NULL AND fever IS NOT NULL AND sore_throat IS NOT NULL AND headache IS NOT NULL AND cough IS NOT NULL AND short_breath IS NOT NULL AND diarrhea IS NOT NULL AND travelled IS NOT NULL
), coarse AS (
  SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, upper(trim(nfc_normalize(clinic))) AS clinic,
         upper(trim(nfc_normalize(sex))) AS sex, CASE WHEN age <> 999 THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_from,
         lower(trim(regexp_replace(nfc_normalize(name), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS person,
         contact = 'Si' AS contact, heart_failure = 'Si' AS heart_failure, hypertension = 'Si' AS hypertension, coronary = 'Si' AS coronary, cancer = 'Si' AS cancer, diabetes = 'Si' AS diabetes, hiv = 'Si' AS hiv, fever = 'Si' AS fever, sore_throat = 'Si' AS sore_throat, headache = 'Si' AS headache, cough = 'Si' AS cough, short_breath = 'Si' AS short_breath, diarrhea = 'Si' AS diarrhea, travelled = 'Si' AS travelled
  FROM once
), first AS (
  SELECT *, count(DISTINCT person) OVER (PARTITION BY month, clinic, sex, age_from) >= 10 AS safe1 FROM coarse
), second AS (
  SELECT *, NOT safe1 AND count(DISTINCT person) FILTER (NOT safe1) OVER (PARTITION BY month, sex, age_from) >= 10 AS safe2 FROM first
), third AS (
  SELECT *, NOT safe1 AND NOT safe2 AND count(DISTINCT person) FILTER (NOT safe1 AND NOT safe2) OVER (PARTITION BY sex, age_from) >= 10 AS safe3 FROM second
)
SELECT CASE WHEN safe1 THEN 1 WHEN safe2 THEN 2 ELSE 3 END AS level, CASE WHEN safe1 OR safe2 THEN month END AS month,
       CASE WHEN safe1 THEN clinic END AS clinic, sex, age_from, contact, heart_failure, hypertension, coronary, cancer, diabetes, hiv, fever, sore_throat, headache, cough, short_breath, diarrhea, travelled
FROM third WHERE safe1 OR safe2 OR safe3
