-- Measurements more than three interquartile ranges beyond the quartiles of their column.
WITH once AS (SELECT * EXCLUDE (quality) FROM wine_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
long AS (
  SELECT * FROM (UNPIVOT once ON COLUMNS(* EXCLUDE (sample_id)) INTO NAME column_name VALUE value) WHERE NOT isnan(value)
),
quartiles AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name
)
SELECT sample_id, column_name, value, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound
FROM long JOIN quartiles USING (column_name)
WHERE value < q1 - 3 * (q3 - q1) - 1e-9 OR value > q3 + 3 * (q3 - q1) + 1e-9
