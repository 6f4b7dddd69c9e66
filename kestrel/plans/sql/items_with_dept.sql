-- Enriched lines with their category's department (left outer).
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
)
SELECT e.category, e.order_id, e.item_id, e.country, e.price, e.quantity, e.ts, e.revenue, e.hour, d.dept
FROM enriched e LEFT JOIN category_depts d ON e.category = d.category
