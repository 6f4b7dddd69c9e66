-- Pearson correlation of alcohol and quality over complete pairs.
SELECT CASE WHEN stddev_pop(alcohol) > 0 AND stddev_pop(quality) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(alcohol, quality) / (stddev_pop(alcohol) * stddev_pop(quality))))
       END AS alcohol_quality_corr
FROM wine_samples
WHERE alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL
