-- Quantity, price and hour of enriched lines without null or NaN.
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
)
SELECT quantity, price, hour FROM enriched
WHERE quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND hour IS NOT NULL
