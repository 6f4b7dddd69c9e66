-- The enriched lines as stored in the silver table.
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
)
SELECT * FROM enriched
