-- Enriched lines after every correction batch, applied in batch order:
-- each item ends with its last batch's row; null-keyed rows are all inserted.
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
),
src AS (
  SELECT DISTINCT batch_id, order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM item_corrections
  WHERE price > 50 AND country IN ('CA', 'US')
),
last AS (
  SELECT * EXCLUDE (rn, batch_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY batch_id DESC) AS rn
    FROM src WHERE item_id IS NOT NULL
  ) WHERE rn = 1
),
final AS (
  SELECT t.* FROM enriched t WHERE t.item_id NOT IN (SELECT item_id FROM last)
  UNION ALL
  SELECT l.* FROM enriched t JOIN last l ON t.item_id = l.item_id
  UNION ALL
  SELECT l.* FROM last l WHERE l.item_id NOT IN (SELECT item_id FROM enriched)
  UNION ALL
  SELECT * EXCLUDE (batch_id) FROM src WHERE item_id IS NULL
)
SELECT * FROM final
