-- The country and category summary ranked by revenue within each country.
WITH s AS (
  SELECT country, category,
         CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units,
         round(sum(price * quantity), 2) AS revenue
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
  GROUP BY country, category
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rev_rank_in_country
FROM s
ORDER BY revenue DESC NULLS LAST
