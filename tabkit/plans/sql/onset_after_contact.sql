-- Per person with a contact: responses and first symptoms within 14 days of it.
WITH once AS (
  SELECT DISTINCT ON (response_id) * FROM screening_responses
  WHERE response_id IS NOT NULL AND submitted_at IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND clinic IS NOT NULL AND contact IS NOT NULL AND heart_failure IS NOT NULL AND hypertension IS NOT NULL AND coronary IS NOT NULL AND cancer IS NOT NULL AND diabetes IS NOT NULL AND hiv IS NOT NULL AND fever IS NOT NULL AND sore_throat IS NOT NULL AND headache IS NOT NULL AND cough IS NOT NULL AND short_breath IS NOT NULL AND diarrhea IS NOT NULL AND travelled IS NOT NULL
), answers AS (
  SELECT lower(trim(regexp_replace(nfc_normalize(name), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS person,
         submitted_at, contact = 'Si' AS contact, 'Si' IN (fever, sore_throat, headache, cough, short_breath, diarrhea) AS ill
  FROM once
), spans AS (
  SELECT *, min(submitted_at) FILTER (contact) OVER (PARTITION BY person) AS first_contact FROM answers WHERE person <> ''
)
SELECT person, first_contact, count(*) AS responses, min(submitted_at) FILTER (ill) AS onset,
       CAST(epoch_us(min(submitted_at) FILTER (ill)) - epoch_us(first_contact) AS BIGINT) // 86400000000 AS days
FROM spans WHERE submitted_at BETWEEN first_contact AND first_contact + INTERVAL 336 HOUR
GROUP BY person, first_contact
