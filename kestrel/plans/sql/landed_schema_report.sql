-- The type of every column in each landed file, and the lines that spoil it.
WITH data AS (
  SELECT file_path, line_no, line, starts_with(file_path, 'raw/sales_csv/') AS sales
  FROM landed_text
  WHERE line_no <> 1 AND trim(line) <> '' AND (starts_with(file_path, 'raw/sales_csv/') OR starts_with(file_path, 'raw/wine/'))
),
split AS (
  SELECT file_path, line_no,
         CASE WHEN sales THEN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
              ELSE regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1) END AS f,
         CASE WHEN sales THEN ['order_id', 'item_id', 'category', 'country', 'price', 'quantity', 'ts']
              ELSE ['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide',
                    'total_sulfur_dioxide', 'density', 'ph', 'sulphates', 'alcohol', 'quality'] END AS names
  FROM data
),
named AS (SELECT file_path, line_no, names, f, unnest(range(1, len(names) + 1)) AS k FROM split),
bare AS (
  SELECT file_path, line_no, names[k] AS column_name,
         nullif(CASE WHEN f[k] LIKE '"%"' THEN replace(f[k][2:-2], '""', '"') ELSE f[k] END, '') AS v
  FROM named
),
kinds AS (
  SELECT *, CASE
      WHEN v IS NULL THEN NULL
      WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 1
      WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 2
      WHEN regexp_full_match(v, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') THEN 3
      WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)')
           AND TRY_CAST(v AS TIMESTAMPTZ) IS NOT NULL THEN 4
      ELSE 5 END AS kind
  FROM bare
),
types AS (
  SELECT file_path, column_name, count(kind) AS n, count(*) FILTER (kind <= 3) AS numbers, count(*) FILTER (kind = 4) AS times,
         ['int', 'bigint', 'double'][max(kind) FILTER (kind <= 3)] AS widest
  FROM kinds GROUP BY ALL
),
named_types AS (
  SELECT file_path, column_name,
         CASE WHEN n > 0 AND numbers = n THEN widest WHEN n > 0 AND times = n THEN 'timestamp' ELSE 'string' END AS inferred_type,
         CASE WHEN 2 * numbers > n THEN widest WHEN 2 * times > n THEN 'timestamp' ELSE 'string' END AS likely_type
  FROM types
)
SELECT file_path, column_name, inferred_type, likely_type,
       coalesce(list(line_no ORDER BY line_no) FILTER (
         kind IS NOT NULL AND likely_type <> 'string' AND CASE likely_type WHEN 'timestamp' THEN kind <> 4 ELSE kind > 3 END), []) AS conflicts
FROM kinds JOIN named_types USING (file_path, column_name)
GROUP BY ALL
