-- Landed lines of the 50 items whose last correction came in most recently.
SELECT * FROM line_items WHERE item_id IN (
  SELECT item_id FROM item_corrections WHERE item_id IS NOT NULL
  GROUP BY item_id ORDER BY max(received_at) DESC NULLS LAST, item_id LIMIT 50)
