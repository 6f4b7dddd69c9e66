-- Orders, units and revenue per UTC date and country of premium North American lines.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS ds, country,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       round(sum(price * quantity), 2) AS revenue
FROM line_items
WHERE price > 50 AND country IN ('CA', 'US')
GROUP BY 1, 2
