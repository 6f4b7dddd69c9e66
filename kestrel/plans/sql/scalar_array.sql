-- Category and country at each line's position in the literal cycles.
SELECT item_id,
       ['Books', 'Games', 'Electronics', 'Grocery', 'Clothing'][CAST((item_id % 5 + 5) % 5 + 1 AS INTEGER)] AS category_slot,
       ['CA', 'US', 'UK', 'DE', 'FR', 'JP', 'CN'][CAST((item_id % 7 + 7) % 7 + 1 AS INTEGER)] AS country_slot
FROM line_items
