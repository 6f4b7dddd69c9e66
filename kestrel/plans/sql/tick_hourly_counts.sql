-- Ticks per epoch-aligned one-hour window and value bucket.
SELECT {'start': to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600), 'end': to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600 + 3600)} AS window,
       CAST(value % 10 AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS cnt
FROM rate_ticks
GROUP BY 1, 2
