-- The two enriched lines with the smallest item_id, quantity raised by ten.
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
)
SELECT order_id, item_id, category, country, price, CAST(quantity + 10 AS INTEGER) AS quantity, ts, revenue, hour
FROM enriched
ORDER BY item_id
LIMIT 2
