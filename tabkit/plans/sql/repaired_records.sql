-- One typed row per distinct record, from the lines with exactly 28 fields.
WITH split AS (
  SELECT line_id, string_split(trim(regexp_replace(line, '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), ' ') AS f FROM record_lines
), numbers AS (
  SELECT line_id, list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+([.,][0-9]+)?')
    THEN regexp_replace(replace(x, ',', '.'), '\.0+$', '') END) AS n
  FROM split WHERE len(f) = 28
), typed AS (
  SELECT line_id, TRY_CAST(CASE WHEN n[1] NOT LIKE '%.%' THEN n[1] END AS INTEGER) AS surgery,
         TRY_CAST(CASE WHEN n[2] NOT LIKE '%.%' THEN n[2] END AS INTEGER) AS age,
         TRY_CAST(CASE WHEN n[3] NOT LIKE '%.%' THEN n[3] END AS BIGINT) AS hospital_number,
         TRY_CAST(n[4] AS DOUBLE) + 0.0 AS rectal_temperature,
         TRY_CAST(n[5] AS DOUBLE) + 0.0 AS pulse,
         TRY_CAST(n[6] AS DOUBLE) + 0.0 AS respiratory_rate,
         TRY_CAST(CASE WHEN n[7] NOT LIKE '%.%' THEN n[7] END AS INTEGER) AS temperature_of_extremities,
         TRY_CAST(CASE WHEN n[8] NOT LIKE '%.%' THEN n[8] END AS INTEGER) AS peripheral_pulse,
         TRY_CAST(CASE WHEN n[9] NOT LIKE '%.%' THEN n[9] END AS INTEGER) AS mucous_membranes,
         TRY_CAST(CASE WHEN n[10] NOT LIKE '%.%' THEN n[10] END AS INTEGER) AS capillary_refill_time,
         TRY_CAST(CASE WHEN n[11] NOT LIKE '%.%' THEN n[11] END AS INTEGER) AS pain,
         TRY_CAST(CASE WHEN n[12] NOT LIKE '%.%' THEN n[12] END AS INTEGER) AS peristalsis,
         TRY_CAST(CASE WHEN n[13] NOT LIKE '%.%' THEN n[13] END AS INTEGER) AS abdominal_distension,
         TRY_CAST(CASE WHEN n[14] NOT LIKE '%.%' THEN n[14] END AS INTEGER) AS nasogastric_tube,
         TRY_CAST(CASE WHEN n[15] NOT LIKE '%.%' THEN n[15] END AS INTEGER) AS nasogastric_reflux,
         TRY_CAST(n[16] AS DOUBLE) + 0.0 AS nasogastric_reflux_ph,
         TRY_CAST(CASE WHEN n[17] NOT LIKE '%.%' THEN n[17] END AS INTEGER) AS rectal_examination_feces,
         TRY_CAST(CASE WHEN n[18] NOT LIKE '%.%' THEN n[18] END AS INTEGER) AS abdomen,
         TRY_CAST(n[19] AS DOUBLE) + 0.0 AS packed_cell_volume,
         TRY_CAST(n[20] AS DOUBLE) + 0.0 AS total_protein,
         TRY_CAST(CASE WHEN n[21] NOT LIKE '%.%' THEN n[21] END AS INTEGER) AS abdominocentesis_appearance,
         TRY_CAST(n[22] AS DOUBLE) + 0.0 AS abdomcentesis_total_protein,
         TRY_CAST(CASE WHEN n[23] NOT LIKE '%.%' THEN n[23] END AS INTEGER) AS outcome,
         TRY_CAST(CASE WHEN n[24] NOT LIKE '%.%' THEN n[24] END AS INTEGER) AS surgical_lesion,
         TRY_CAST(CASE WHEN n[25] NOT LIKE '%.%' THEN n[25] END AS INTEGER) AS lesion_1,
         TRY_CAST(CASE WHEN n[26] NOT LIKE '%.%' THEN n[26] END AS INTEGER) AS lesion_2,
         TRY_CAST(CASE WHEN n[27] NOT LIKE '%.%' THEN n[27] END AS INTEGER) AS lesion_3,
         TRY_CAST(CASE WHEN n[28] NOT LIKE '%.%' THEN n[28] END AS INTEGER) AS cp_data
  FROM numbers
)
SELECT min(line_id) AS line_id, * EXCLUDE (line_id), count(*) AS copies FROM typed GROUP BY ALL
