-- Different ticks and the sum of their buckets per minute, every ten seconds.
WITH ticks AS (SELECT DISTINCT timestamp, value FROM rate_ticks),
placed AS (
  SELECT floor(epoch_us(timestamp) / 10000000) * 10 - shift AS start, value % 10 AS bucket
  FROM ticks, (SELECT unnest([0, 10, 20, 30, 40, 50]) AS shift)
)
SELECT {'start': to_timestamp(start), 'end': to_timestamp(start + 60)} AS window,
       count(*) AS ticks, CAST(sum(bucket) AS BIGINT) AS value_sum
FROM placed
GROUP BY start
