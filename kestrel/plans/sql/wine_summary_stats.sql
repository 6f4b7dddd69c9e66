-- Row count and mean, minimum and maximum quality.
SELECT CAST(count(*) AS BIGINT) AS total_rows, avg(quality) AS avg_quality,
       min(quality) AS min_quality, max(quality) AS max_quality
FROM wine_samples
