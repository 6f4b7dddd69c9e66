-- Premium North American lines per price band.
SELECT price_band, CAST(count(*) AS BIGINT) AS cnt
FROM (
  SELECT CASE WHEN price IS NULL THEN 'unknown'
              WHEN isnan(price) THEN 'low'
              WHEN price >= 75 THEN 'high'
              WHEN price >= 40 THEN 'mid'
              ELSE 'low' END AS price_band
  FROM line_items
  WHERE price > 50 AND country IN ('CA', 'US')
) b
GROUP BY price_band
ORDER BY price_band NULLS FIRST
