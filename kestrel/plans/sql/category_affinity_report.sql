-- Orders holding each pair of known categories, compared with chance.
WITH held AS (
  SELECT DISTINCT order_id, category FROM line_items
  WHERE category IN (SELECT category FROM category_depts)
),
each_one AS (SELECT category, count(*) AS n FROM held GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders_both
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
  GROUP BY ALL
)
SELECT category_a, category_b, a.n AS orders_a, b.n AS orders_b, orders_both,
       orders_both * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each_one a ON category_a = a.category JOIN each_one b ON category_b = b.category
