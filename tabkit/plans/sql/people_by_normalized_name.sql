-- Normalized names that complete rows file under more than one response id.
WITH clean AS (SELECT * FROM screening_responses WHERE response_id IS NOT NULL AND submitted_at IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND clinic IS NOT NULL AND contact IS NOT NULL AND heart_failure IS NOT NULL AND hypertension IS NOT NULL AND coronary IS NOT NULL AND cancer IS NOT NULL AND diabetes IS NOT NULL AND hiv IS NOT NULL AND fever IS NOT NULL AND sore_throat IS NOT NULL AND headache IS NOT NULL AND cough IS NOT NULL AND short_breath IS NOT NULL AND diarrhea IS NOT NULL AND travelled IS NOT NULL),
keyed AS (
  SELECT lower(trim(nfc_normalize(regexp_replace(name, '\s+', ' ', 'g')))) AS normalized_name, response_id FROM clean
)
SELECT normalized_name, CAST(count(DISTINCT response_id) AS BIGINT) AS response_ids, CAST(count(*) AS BIGINT) AS rows
FROM keyed GROUP BY normalized_name HAVING count(DISTINCT response_id) > 1
