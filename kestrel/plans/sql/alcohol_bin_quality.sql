-- Mean quality and sample count per whole-percent alcohol bin.
SELECT CAST(floor(alcohol) AS BIGINT) AS alcohol_bin, avg(quality) AS avg_quality, CAST(count(*) AS BIGINT) AS count_wines
FROM wine_samples
WHERE alcohol IS NULL OR NOT isnan(alcohol)
GROUP BY 1
ORDER BY 1 NULLS FIRST
