-- Units and revenue per country and category before and after all correction batches.
WITH enriched AS (
  SELECT order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
),
src AS (
  SELECT DISTINCT batch_id, order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM item_corrections
  WHERE price > 50 AND country IN ('CA', 'US')
),
last AS (
  SELECT * EXCLUDE (rn, batch_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY batch_id DESC) AS rn
    FROM src WHERE item_id IS NOT NULL
  ) WHERE rn = 1
),
final AS (
  SELECT t.* FROM enriched t WHERE t.item_id NOT IN (SELECT item_id FROM last)
  UNION ALL
  SELECT l.* FROM enriched t JOIN last l ON t.item_id = l.item_id
  UNION ALL
  SELECT l.* FROM last l WHERE l.item_id NOT IN (SELECT item_id FROM enriched)
  UNION ALL
  SELECT * EXCLUDE (batch_id) FROM src WHERE item_id IS NULL
),
b AS (SELECT country, category, CAST(sum(quantity) AS BIGINT) AS units, round(sum(price * quantity), 2) AS revenue
      FROM enriched GROUP BY country, category),
a AS (SELECT country, category, CAST(sum(quantity) AS BIGINT) AS units, round(sum(price * quantity), 2) AS revenue
      FROM final GROUP BY country, category)
SELECT coalesce(b.country, a.country) AS country,
       CASE WHEN b.country IS NOT NULL THEN b.category ELSE a.category END AS category,
       b.units AS units_before, b.revenue AS revenue_before,
       a.units AS units_after, a.revenue AS revenue_after,
       round(a.revenue - b.revenue, 2) AS revenue_delta
FROM b FULL OUTER JOIN a
  ON b.country IS NOT DISTINCT FROM a.country AND b.category IS NOT DISTINCT FROM a.category
