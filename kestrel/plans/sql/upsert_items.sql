-- Correction batch 1 merged into the enriched lines by item_id.
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
),
b AS (SELECT * EXCLUDE (batch_id) FROM (SELECT DISTINCT * FROM (
  SELECT batch_id, order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM item_corrections
  WHERE batch_id = 1 AND price > 50 AND country IN ('CA', 'US'))))
SELECT t.* FROM enriched t WHERE t.item_id NOT IN (SELECT item_id FROM b WHERE item_id IS NOT NULL)
UNION ALL
SELECT s.* FROM enriched t JOIN b s ON t.item_id = s.item_id
UNION ALL
SELECT s.* FROM b s WHERE s.item_id IS NULL OR s.item_id NOT IN (SELECT item_id FROM enriched)
