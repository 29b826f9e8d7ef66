-- Training rows per label and their share.
WITH parsed AS (
  SELECT line_id, list_transform(string_split(l, ' '), lambda x: CASE WHEN x IN ('', '?') THEN NULL ELSE x END) AS f
  FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM record_lines)
  WHERE l <> ''
), records AS (SELECT line_id, f[1] AS surgery, f[2] AS age, f[3] AS hospital_number, f[4] AS rectal_temperature, f[5] AS pulse,
       f[6] AS respiratory_rate, f[7] AS temperature_of_extremities, f[8] AS peripheral_pulse,
       f[9] AS mucous_membranes, f[10] AS capillary_refill_time, f[11] AS pain, f[12] AS peristalsis,
       f[13] AS abdominal_distension, f[14] AS nasogastric_tube, f[15] AS nasogastric_reflux,
       f[16] AS nasogastric_reflux_ph, f[17] AS rectal_examination_feces, f[18] AS abdomen,
       f[19] AS packed_cell_volume, f[20] AS total_protein, f[21] AS abdominocentesis_appearance,
       f[22] AS abdomcentesis_total_protein, f[23] AS outcome, f[24] AS surgical_lesion, f[25] AS lesion_1,
       f[26] AS lesion_2, f[27] AS lesion_3, f[28] AS cp_data FROM parsed), prepared AS (
  SELECT line_id, surgery, age, CASE WHEN regexp_full_match(rectal_temperature, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rectal_temperature AS DOUBLE) END AS rectal_temperature, pulse, respiratory_rate,
         temperature_of_extremities, peripheral_pulse, mucous_membranes, capillary_refill_time, pain, peristalsis,
         abdominal_distension, nasogastric_tube, nasogastric_reflux, nasogastric_reflux_ph, rectal_examination_feces,
         abdomen, packed_cell_volume, total_protein, abdominocentesis_appearance, abdomcentesis_total_protein,
         surgical_lesion, lesion_1, CASE WHEN regexp_full_match(outcome, '[+-]?[0-9]+') THEN TRY_CAST(outcome AS INTEGER) END AS label
  FROM records
  WHERE CASE WHEN regexp_full_match(outcome, '[+-]?[0-9]+') THEN TRY_CAST(outcome AS INTEGER) END IN (1, 2) AND CASE WHEN regexp_full_match(rectal_temperature, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(rectal_temperature AS DOUBLE) END IS NOT NULL
),
train AS (SELECT label FROM prepared WHERE CAST(CAST(CONCAT('0x', substr(md5(CONCAT('1234:', CAST(line_id AS VARCHAR))), 1, 8)) AS UBIGINT) % 100 AS INTEGER) < 70)
SELECT label, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY label
