-- Valid landed wine lines parsed into typed rows, columns named by each file's header.
WITH wine AS (
  SELECT * FROM landed_text WHERE starts_with(file_path, 'raw/wine/')
),
headers AS (
  SELECT file_path,
         list_transform(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ';'),
                        lambda x: lower(replace(replace(trim(x), '"', ''), ' ', '_'))) AS names
  FROM wine WHERE line_no = 1
),
data AS (
  SELECT w.file_path, w.line_no, string_split(w.line, ';') AS fields, h.names
  FROM wine w JOIN headers h ON w.file_path = h.file_path
  WHERE w.line_no <> 1 AND trim(w.line) <> ''
)
SELECT file_path, line_no,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'fixed_acidity')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'fixed_acidity')], '') END AS DOUBLE) AS fixed_acidity,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'volatile_acidity')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'volatile_acidity')], '') END AS DOUBLE) AS volatile_acidity,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'citric_acid')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'citric_acid')], '') END AS DOUBLE) AS citric_acid,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'residual_sugar')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'residual_sugar')], '') END AS DOUBLE) AS residual_sugar,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'chlorides')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'chlorides')], '') END AS DOUBLE) AS chlorides,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'free_sulfur_dioxide')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'free_sulfur_dioxide')], '') END AS DOUBLE) AS free_sulfur_dioxide,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'total_sulfur_dioxide')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'total_sulfur_dioxide')], '') END AS DOUBLE) AS total_sulfur_dioxide,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'density')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'density')], '') END AS DOUBLE) AS density,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'ph')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'ph')], '') END AS DOUBLE) AS ph,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'sulphates')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'sulphates')], '') END AS DOUBLE) AS sulphates,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'alcohol')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'alcohol')], '') END AS DOUBLE) AS alcohol,
       TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'quality')], ''), '[+-]?[0-9]+') THEN nullif(fields[list_position(names, 'quality')], '') END AS INTEGER) AS quality
FROM data
WHERE len(fields) = len(names)
  AND list_position(names, 'fixed_acidity') IS NOT NULL
  AND list_position(names, 'volatile_acidity') IS NOT NULL
  AND list_position(names, 'citric_acid') IS NOT NULL
  AND list_position(names, 'residual_sugar') IS NOT NULL
  AND list_position(names, 'chlorides') IS NOT NULL
  AND list_position(names, 'free_sulfur_dioxide') IS NOT NULL
  AND list_position(names, 'total_sulfur_dioxide') IS NOT NULL
  AND list_position(names, 'density') IS NOT NULL
  AND list_position(names, 'ph') IS NOT NULL
  AND list_position(names, 'sulphates') IS NOT NULL
  AND list_position(names, 'alcohol') IS NOT NULL
  AND list_position(names, 'quality') IS NOT NULL
  AND (nullif(fields[list_position(names, 'fixed_acidity')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'fixed_acidity')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'fixed_acidity')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'volatile_acidity')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'volatile_acidity')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'volatile_acidity')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'citric_acid')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'citric_acid')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'citric_acid')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'residual_sugar')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'residual_sugar')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'residual_sugar')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'chlorides')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'chlorides')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'chlorides')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'free_sulfur_dioxide')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'free_sulfur_dioxide')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'free_sulfur_dioxide')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'total_sulfur_dioxide')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'total_sulfur_dioxide')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'total_sulfur_dioxide')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'density')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'density')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'density')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'ph')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'ph')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'ph')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'sulphates')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'sulphates')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'sulphates')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'alcohol')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'alcohol')], ''), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN nullif(fields[list_position(names, 'alcohol')], '') END AS DOUBLE) IS NOT NULL)
  AND (nullif(fields[list_position(names, 'quality')], '') IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(nullif(fields[list_position(names, 'quality')], ''), '[+-]?[0-9]+') THEN nullif(fields[list_position(names, 'quality')], '') END AS INTEGER) IS NOT NULL)
