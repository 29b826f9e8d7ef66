-- Missing values per record field.
WITH parsed AS (
  SELECT line_id, list_transform(string_split(l, ' '), lambda x: CASE WHEN x IN ('', '?') THEN NULL ELSE x END) AS f
  FROM (SELECT line_id, regexp_replace(line, '\r$', '') AS l FROM record_lines)
  WHERE l <> ''
),
names AS (
  SELECT * FROM (VALUES
    (1, 'surgery?'), (2, 'Age'), (3, 'Hospital Number'), (4, 'rectal temperature'), (5, 'pulse'),
    (6, 'respiratory rate'), (7, 'temperature of extremities'), (8, 'peripheral pulse'), (9, 'mucous membranes'),
    (10, 'capillary refill time'), (11, 'pain'), (12, 'peristalsis'), (13, 'abdominal distension'),
    (14, 'nasogastric tube'), (15, 'nasogastric reflux'), (16, 'nasogastric reflux PH'),
    (17, 'rectal examination - feces'), (18, 'abdomen'), (19, 'packed cell volume'), (20, 'total protein'),
    (21, 'abdominocentesis appearance'), (22, 'abdomcentesis total protein'), (23, 'outcome'),
    (24, 'surgical lesion?'), (25, 'lesion_1'), (26, 'lesion_2'), (27, 'lesion_3'), (28, 'cp_data')) v(position, field)
)
SELECT CAST(names.position AS INTEGER) AS position, names.field,
       CAST(count(*) FILTER (WHERE parsed.f[names.position] IS NULL) AS BIGINT) AS missing,
       CAST(count(*) AS BIGINT) AS records
FROM names, parsed
GROUP BY names.position, names.field
