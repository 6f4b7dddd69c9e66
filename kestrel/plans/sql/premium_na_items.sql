-- Sale lines priced above 50 in CA or US, unchanged.
SELECT order_id, item_id, category, country, price, quantity, ts
FROM line_items
WHERE price > 50 AND country IN ('CA', 'US')
