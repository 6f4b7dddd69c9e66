-- Orders, units and revenue per country and category of premium North American lines.
SELECT country, category,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       round(sum(price * quantity), 2) AS revenue
FROM line_items
WHERE price > 50 AND country IN ('CA', 'US')
GROUP BY country, category
ORDER BY revenue DESC NULLS LAST
