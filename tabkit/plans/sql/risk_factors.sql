-- Odds ratios of being ill per factor, crude and adjusted for sex and age.
WITH once AS (
  SELECT DISTINCT ON (response_id) * FROM screening_responses
  WHERE response_id IS NOT NULL AND submitted_at IS NOT NULL AND received_at IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND clinic IS NOT NULL AND contact IS NOT NULL AND heart_failure IS NOT NULL AND hypertension IS NOT NULL AND coronary IS NOT NULL AND cancer IS NOT NULL AND diabetes IS NOT NULL AND hiv IS NOT NULL AND fever IS NOT NULL AND sore_throat IS NOT NULL AND headache IS NOT NULL AND cough IS NOT NULL AND short_breath IS NOT NULL AND diarrhea IS NOT NULL AND travelled IS NOT NULL
), answers AS (
  SELECT upper(trim(sex)) AS sex, floor(age / 10) AS decade, 'Si' IN (fever, sore_throat, headache, cough, short_breath, diarrhea) AS ill,
         unnest(['contact', 'travelled', 'heart_failure', 'hypertension', 'coronary', 'cancer', 'diabetes', 'hiv']) AS factor,
         unnest([contact, travelled, heart_failure, hypertension, coronary, cancer, diabetes, hiv]) = 'Si' AS has
  FROM once WHERE age <> 999
), strata AS (
  SELECT factor, count(*) FILTER (has AND ill) AS a, count(*) FILTER (has AND NOT ill) AS b,
         count(*) FILTER (NOT has AND ill) AS c, count(*) FILTER (NOT has AND NOT ill) AS d, count(*) AS n
  FROM answers GROUP BY factor, sex, decade
), sums AS (
  SELECT factor, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d, sum(a * d / n) AS r, sum(b * c / n) AS s,
         sum((a + d) / n * (a * d / n)) AS pr, sum((a + d) / n * (b * c / n) + (b + c) / n * (a * d / n)) AS cross_terms,
         sum((b + c) / n * (b * c / n)) AS qs
  FROM strata GROUP BY factor
), ratios AS (
  SELECT *, a * d / nullif(b * c, 0) AS crude, r / nullif(s, 0) AS adjusted,
         CASE WHEN r > 0 AND s > 0 THEN 1.96 * sqrt(pr / (2 * r * r) + cross_terms / (2 * r * s) + qs / (2 * s * s)) END AS width
  FROM sums
)
SELECT factor, CAST(a AS BIGINT) AS with_ill, CAST(b AS BIGINT) AS with_well, CAST(c AS BIGINT) AS without_ill, CAST(d AS BIGINT) AS without_well,
       crude, adjusted, adjusted * exp(-width) AS low, adjusted * exp(width) AS high
FROM ratios
