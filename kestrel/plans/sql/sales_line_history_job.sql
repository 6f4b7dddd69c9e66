-- Every line and period with unchanged values, as the correction batches changed them.
WITH landed AS (SELECT DISTINCT order_id, item_id, category, country, price, quantity, ts FROM line_items),
batches AS (
  SELECT * EXCLUDE (n) FROM (
    SELECT *, count(*) OVER (PARTITION BY batch_id, item_id) AS n
    FROM (SELECT DISTINCT batch_id, order_id, item_id, category, country, price, quantity, ts FROM item_corrections)
  ) WHERE n = 1 OR item_id IS NULL
),
events AS (
  SELECT 0 AS batch_id, * FROM landed
  UNION ALL SELECT * FROM batches WHERE item_id IS NOT NULL
),
changed AS (
  SELECT * EXCLUDE (before, now) FROM (
    SELECT *, lag(now) OVER (PARTITION BY item_id ORDER BY batch_id) AS before FROM (
      SELECT *, hash(order_id, category, country, price, quantity, ts)::VARCHAR AS now FROM events)
  ) WHERE before IS DISTINCT FROM now
)
SELECT batch_id AS from_batch, lead(batch_id) OVER (PARTITION BY item_id ORDER BY batch_id) AS to_batch,
       order_id, item_id, category, country, price, quantity, ts
FROM changed
UNION ALL
SELECT batch_id, NULL, order_id, item_id, category, country, price, quantity, ts FROM batches WHERE item_id IS NULL
