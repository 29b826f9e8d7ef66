-- One typed row per response: spelling variants united, unreadable values null.
WITH spaces AS (
  SELECT '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+' AS run
)
SELECT DISTINCT ON (response_id) response_id, submitted_at, received_at,
  nullif(trim(regexp_replace(nfc_normalize(name), run, ' ', 'g')), '') AS name,
  nullif(age, 999) AS age,
  MAP {'F': 'F', 'M': 'M'}[upper(trim(regexp_replace(sex, run, ' ', 'g')))] AS sex,
  upper(nullif(trim(regexp_replace(nfc_normalize(clinic), run, ' ', 'g')), '')) AS clinic,
  MAP {'si': true, 's': true, 'no': false, 'n': false}[strip_accents(lower(trim(regexp_replace(
    COLUMNS('^(contact|heart_failure|hypertension|coronary|cancer|diabetes|hiv|fever|sore_throat|headache|cough|short_breath|diarrhea|travelled)$'),
    run, ' ', 'g'))))] AS '\0'
FROM screening_responses, spaces
