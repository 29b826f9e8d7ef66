-- Weeks with clearly more people with symptoms than in the eight weeks before.
WITH once AS (
  SELECT DISTINCT ON (response_id) * FROM screening_responses
  WHERE response_id IS NOT NULL AND submitted_at IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND clinic IS NOT NULL AND contact IS NOT NULL AND heart_failure IS NOT NULL AND hypertension IS NOT NULL AND coronary IS NOT NULL AND cancer IS NOT NULL AND diabetes IS NOT NULL AND hiv IS NOT NULL AND fever IS NOT NULL AND sore_throat IS NOT NULL AND headache IS NOT NULL AND cough IS NOT NULL AND short_breath IS NOT NULL AND diarrhea IS NOT NULL AND travelled IS NOT NULL
), counts AS (
  SELECT upper(trim(nfc_normalize(clinic))) AS clinic, CAST(date_trunc('week', submitted_at) AS DATE) AS week,
         count(*) FILTER ('Si' IN (fever, sore_throat, headache, cough, short_breath, diarrhea)) AS cases
  FROM once GROUP BY ALL
), calendar AS (
  SELECT clinic, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM counts GROUP BY clinic
), weekly AS (
  SELECT clinic, week, coalesce(cases, 0) AS cases FROM calendar LEFT JOIN counts USING (clinic, week)
), judged AS (
  SELECT *, count(*) OVER before AS weeks, avg(cases) OVER before AS usual, stddev_samp(cases) OVER before AS spread
  FROM weekly WINDOW before AS (PARTITION BY clinic ORDER BY week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT clinic, week, cases, usual, round(usual + 2 * spread, 6) AS threshold
FROM judged WHERE weeks = 8 AND cases > round(usual + 2 * spread, 6)
