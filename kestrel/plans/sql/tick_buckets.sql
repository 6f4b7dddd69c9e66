-- Every tick with its value bucket.
SELECT timestamp, CAST(value % 10 AS INTEGER) AS value FROM rate_ticks
