-- Price band of every sale line.
SELECT item_id, price,
       CASE WHEN price IS NULL THEN 'unknown'
            WHEN isnan(price) THEN 'low'
            WHEN price >= 75 THEN 'high'
            WHEN price >= 40 THEN 'mid'
            ELSE 'low' END AS price_band
FROM line_items
