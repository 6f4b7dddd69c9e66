-- Ticks per epoch-aligned ten-second window and value bucket.
SELECT {'start': to_timestamp(floor(epoch_us(timestamp) / 10000000) * 10), 'end': to_timestamp(floor(epoch_us(timestamp) / 10000000) * 10 + 10)} AS window,
       CAST(value % 10 AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS cnt
FROM rate_ticks
GROUP BY 1, 2
