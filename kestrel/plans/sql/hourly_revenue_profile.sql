-- Orders, units and revenue per UTC hour of premium North American lines.
SELECT CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       round(sum(price * quantity), 2) AS revenue
FROM line_items
WHERE price > 50 AND country IN ('CA', 'US')
GROUP BY 1
ORDER BY hour NULLS FIRST
