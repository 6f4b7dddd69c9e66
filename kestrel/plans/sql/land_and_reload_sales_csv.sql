-- Every line with its UTC sale date.
SELECT order_id, item_id, category, country, price, quantity, ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS ds
FROM line_items
