-- Orders, units and revenue per country and department.
SELECT l.country, d.dept,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       round(sum(l.price * l.quantity), 2) AS revenue
FROM line_items l LEFT JOIN category_depts d ON l.category = d.category
WHERE l.price > 50 AND l.country IN ('CA', 'US')
GROUP BY l.country, d.dept
ORDER BY revenue DESC NULLS LAST
