-- Per correction batch: rows received, passing the filter, distinct, items matched and rows inserted.
WITH enriched_keys AS (
  SELECT DISTINCT item_id FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US') AND item_id IS NOT NULL
),
received AS (SELECT batch_id, count(*) AS received_rows FROM item_corrections GROUP BY batch_id),
prepared AS (
  SELECT batch_id, order_id, item_id, category, country, price, quantity, ts,
         price * quantity AS revenue,
         CAST(date_part('hour', ts AT TIME ZONE 'UTC') AS INTEGER) AS hour
  FROM item_corrections
  WHERE price > 50 AND country IN ('CA', 'US')
),
passing AS (SELECT batch_id, count(*) AS passing_rows FROM prepared GROUP BY batch_id),
d AS (SELECT DISTINCT * FROM prepared),
first_seen AS (SELECT item_id, min(batch_id) AS first_batch FROM d WHERE item_id IS NOT NULL GROUP BY item_id),
keyed AS (
  SELECT d.batch_id, d.item_id,
         d.item_id IS NOT NULL AND (k.item_id IS NOT NULL OR f.first_batch < d.batch_id) AS matched
  FROM d
  LEFT JOIN first_seen f ON d.item_id = f.item_id
  LEFT JOIN enriched_keys k ON d.item_id = k.item_id
),
per AS (
  SELECT batch_id, count(*) AS distinct_rows,
         count(DISTINCT CASE WHEN matched THEN item_id END) AS matched_items,
         count(*) FILTER (WHERE NOT matched) AS inserted_rows
  FROM keyed GROUP BY batch_id
)
SELECT r.batch_id,
       CAST(r.received_rows AS BIGINT) AS received_rows,
       CAST(coalesce(p.passing_rows, 0) AS BIGINT) AS passing_rows,
       CAST(coalesce(q.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(q.matched_items, 0) AS BIGINT) AS matched_items,
       CAST(coalesce(q.inserted_rows, 0) AS BIGINT) AS inserted_rows
FROM received r
LEFT JOIN passing p ON r.batch_id = p.batch_id
LEFT JOIN per q ON r.batch_id = q.batch_id
ORDER BY r.batch_id
