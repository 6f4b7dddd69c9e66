-- Revenue per country of premium North American lines sold on 2025-06-15 (UTC).
SELECT country,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       round(sum(price * quantity), 2) AS revenue
FROM line_items
WHERE price > 50 AND country IN ('CA', 'US') AND CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2025-06-15'
GROUP BY country
