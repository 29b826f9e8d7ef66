-- Share of test rows whose predicted index equals the label index.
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
cats AS (
  SELECT line_id, CAST(CAST(CONCAT('0x', substr(md5(CONCAT('1234:', CAST(line_id AS VARCHAR))), 1, 8)) AS UBIGINT) % 100 AS INTEGER) < 70 AS is_train, coalesce(surgery, ' ') AS surgery, coalesce(age, ' ') AS age,
         coalesce(abdomen, ' ') AS abdomen, coalesce(CAST(label AS VARCHAR), ' ') AS label
  FROM prepared
),
long AS (
  SELECT 'surgery?' AS feature, surgery AS category FROM cats WHERE is_train
  UNION ALL SELECT 'Age', age FROM cats WHERE is_train
  UNION ALL SELECT 'abdomen', abdomen FROM cats WHERE is_train
  UNION ALL SELECT 'label', label FROM cats WHERE is_train
),
idx AS (
  SELECT feature, category, count(*) AS train_rows,
         row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1 AS idx
  FROM long GROUP BY feature, category
),
sizes AS (SELECT feature, count(*) AS n FROM idx GROUP BY feature),
assembled AS (
  SELECT c.line_id, c.is_train,
         CAST(coalesce(s.idx, (SELECT n FROM sizes WHERE feature = 'surgery?')) AS DOUBLE) AS surgery_idx,
         CAST(coalesce(a.idx, (SELECT n FROM sizes WHERE feature = 'Age')) AS DOUBLE) AS age_idx,
         CAST(coalesce(b.idx, (SELECT n FROM sizes WHERE feature = 'abdomen')) AS DOUBLE) AS abdomen_idx,
         CAST(coalesce(l.idx, (SELECT n FROM sizes WHERE feature = 'label')) AS DOUBLE) AS label_idx
  FROM cats c
  LEFT JOIN idx s ON s.feature = 'surgery?' AND s.category = c.surgery
  LEFT JOIN idx a ON a.feature = 'Age' AND a.category = c.age
  LEFT JOIN idx b ON b.feature = 'abdomen' AND b.category = c.abdomen
  LEFT JOIN idx l ON l.feature = 'label' AND l.category = c.label
),
scaled AS (
  SELECT line_id, is_train, label_idx,
         CASE WHEN surgery_idx + age_idx + abdomen_idx = 0 THEN 0.0 ELSE surgery_idx / (surgery_idx + age_idx + abdomen_idx) END AS f1,
         CASE WHEN surgery_idx + age_idx + abdomen_idx = 0 THEN 0.0 ELSE age_idx / (surgery_idx + age_idx + abdomen_idx) END AS f2,
         CASE WHEN surgery_idx + age_idx + abdomen_idx = 0 THEN 0.0 ELSE abdomen_idx / (surgery_idx + age_idx + abdomen_idx) END AS f3
  FROM assembled
),
weights AS (SELECT k, sin(k + 1) / 2 AS w FROM range(116) t(k)),
layers AS (SELECT * FROM (VALUES (1, 3, 11, 0), (2, 11, 5, 44), (3, 5, 2, 104)) v(layer, n_in, n_out, off)),
cells AS (
  SELECT layer, i, j, off + i * n_out + j AS k, off + n_in * n_out + j AS bk
  FROM (SELECT layer, n_in, n_out, off, unnest(range(n_in)) AS i FROM layers), LATERAL (SELECT unnest(range(n_out)) AS j)
),
matrix AS (SELECT c.layer, c.i, c.j, w.w, bw.w AS bias FROM cells c JOIN weights w ON w.k = c.k JOIN weights bw ON bw.k = c.bk),
x0 AS (
  SELECT line_id, 0 AS i, f1 AS v FROM scaled UNION ALL SELECT line_id, 1, f2 FROM scaled UNION ALL SELECT line_id, 2, f3 FROM scaled
),
h1 AS (
  SELECT x.line_id, m.j AS i, 1 / (1 + exp(-(sum(m.w * x.v) + any_value(m.bias)))) AS v
  FROM x0 x JOIN matrix m ON m.layer = 1 AND m.i = x.i GROUP BY x.line_id, m.j
),
h2 AS (
  SELECT x.line_id, m.j AS i, 1 / (1 + exp(-(sum(m.w * x.v) + any_value(m.bias)))) AS v
  FROM h1 x JOIN matrix m ON m.layer = 2 AND m.i = x.i GROUP BY x.line_id, m.j
),
raw AS (
  SELECT x.line_id, m.j, sum(m.w * x.v) + any_value(m.bias) AS v
  FROM h2 x JOIN matrix m ON m.layer = 3 AND m.i = x.i GROUP BY x.line_id, m.j
),
out AS (
  SELECT line_id, max(v) FILTER (WHERE j = 0) AS raw0, max(v) FILTER (WHERE j = 1) AS raw1 FROM raw GROUP BY line_id
),
scored AS (
  SELECT s.line_id, s.is_train, s.label_idx, o.raw0, o.raw1,
         exp(o.raw0 - greatest(o.raw0, o.raw1)) / (exp(o.raw0 - greatest(o.raw0, o.raw1)) + exp(o.raw1 - greatest(o.raw0, o.raw1))) AS p0,
         exp(o.raw1 - greatest(o.raw0, o.raw1)) / (exp(o.raw0 - greatest(o.raw0, o.raw1)) + exp(o.raw1 - greatest(o.raw0, o.raw1))) AS p1
  FROM scaled s JOIN out o USING (line_id)
),
test AS (
  SELECT line_id, label_idx, p1, CASE WHEN p1 > p0 THEN 1.0 ELSE 0.0 END AS prediction FROM scored WHERE NOT is_train
)
SELECT avg(CASE WHEN prediction = label_idx THEN 1.0 ELSE 0.0 END) AS accuracy, CAST(count(*) AS BIGINT) AS rows FROM test
