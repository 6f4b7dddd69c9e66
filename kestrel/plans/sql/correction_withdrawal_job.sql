-- The sales table after all correction batches but the sixth.
WITH landed AS (SELECT DISTINCT order_id, item_id, category, country, price, quantity, ts FROM line_items),
batches AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY batch_id, item_id) AS n
    FROM (SELECT DISTINCT batch_id, order_id, item_id, category, country, price, quantity, ts FROM item_corrections
          WHERE batch_id <> 6)
  ) WHERE n = 1 OR item_id IS NULL
),
last AS (
  SELECT * EXCLUDE (batch_id) FROM batches WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY batch_id DESC) = 1
),
sales AS (
  SELECT * FROM landed WHERE item_id NOT IN (SELECT item_id FROM last)
  UNION ALL SELECT * FROM last
  UNION ALL SELECT * EXCLUDE (batch_id) FROM batches WHERE item_id IS NULL
)
SELECT * FROM sales
