-- Valid landed sales lines parsed into typed rows.
WITH sales AS (
  SELECT file_path, line_no, line,
         line_no = 1 AS is_header,
         line_no <> 1 AND trim(line) <> '' AS is_data
  FROM landed_text
  WHERE starts_with(file_path, 'raw/sales_csv/')
),
split AS (
  SELECT *,
         regexp_full_match(line, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS well_formed,
         len(string_split(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',')) AS n_fields,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1),
                        lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM sales
),
typed AS (
  SELECT file_path, line_no, line, is_header, is_data,
         TRY_CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS BIGINT) AS order_id,
         TRY_CAST(CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN f[2] END AS BIGINT) AS item_id,
         f[3] AS category, f[4] AS country,
         TRY_CAST(CASE WHEN regexp_full_match(f[5], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN f[5] END AS DOUBLE) AS price,
         TRY_CAST(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN f[6] END AS INTEGER) AS quantity,
         TRY_CAST(CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)') THEN f[7] END AS TIMESTAMPTZ) AS ts,
         TRY_CAST(nullif(regexp_extract(file_path, 'ds=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS ds,
         well_formed AND n_fields = 7
           AND f[1] IS NOT NULL AND f[2] IS NOT NULL
           AND TRY_CAST(CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN f[1] END AS BIGINT) IS NOT NULL
           AND TRY_CAST(CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN f[2] END AS BIGINT) IS NOT NULL
           AND (f[5] IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(f[5], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN f[5] END AS DOUBLE) IS NOT NULL)
           AND (f[6] IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN f[6] END AS INTEGER) IS NOT NULL)
           AND (f[7] IS NULL OR TRY_CAST(CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)') THEN f[7] END AS TIMESTAMPTZ) IS NOT NULL)
           AS valid
  FROM split
)
SELECT file_path, line_no, order_id, item_id, category, country, price, quantity, ts, ds
FROM typed WHERE is_data AND valid
