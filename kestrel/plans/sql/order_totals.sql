-- Lines, units and revenue per order over every line.
SELECT order_id,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       round(sum(price * quantity), 2) AS revenue
FROM line_items
GROUP BY order_id
