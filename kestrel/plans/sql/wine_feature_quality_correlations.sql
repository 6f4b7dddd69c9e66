-- Correlation of each measurement with quality over complete pairs.
SELECT 'fixed_acidity' AS column_name, CAST(count(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN fixed_acidity END) > 0 AND stddev_pop(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN fixed_acidity END, CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN fixed_acidity END) * stddev_pop(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, CAST(count(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN volatile_acidity END) > 0 AND stddev_pop(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN volatile_acidity END, CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN volatile_acidity END) * stddev_pop(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, CAST(count(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN citric_acid END) > 0 AND stddev_pop(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN citric_acid END, CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN citric_acid END) * stddev_pop(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, CAST(count(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN residual_sugar END) > 0 AND stddev_pop(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN residual_sugar END, CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN residual_sugar END) * stddev_pop(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, CAST(count(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN chlorides END) > 0 AND stddev_pop(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN chlorides END, CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN chlorides END) * stddev_pop(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, CAST(count(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN free_sulfur_dioxide END) > 0 AND stddev_pop(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN free_sulfur_dioxide END, CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN free_sulfur_dioxide END) * stddev_pop(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, CAST(count(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN total_sulfur_dioxide END) > 0 AND stddev_pop(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN total_sulfur_dioxide END, CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN total_sulfur_dioxide END) * stddev_pop(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, CAST(count(CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN density END) > 0 AND stddev_pop(CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN density END, CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN density END) * stddev_pop(CASE WHEN density IS NOT NULL AND NOT isnan(density) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, CAST(count(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN ph END) > 0 AND stddev_pop(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN ph END, CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN ph END) * stddev_pop(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, CAST(count(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN sulphates END) > 0 AND stddev_pop(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN sulphates END, CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN sulphates END) * stddev_pop(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, CAST(count(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN 1 END) AS BIGINT) AS pairs, CASE WHEN stddev_pop(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN alcohol END) > 0 AND stddev_pop(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) > 0 THEN greatest(-1.0, least(1.0, covar_pop(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN alcohol END, CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) / (stddev_pop(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN alcohol END) * stddev_pop(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) AND quality IS NOT NULL THEN CAST(quality AS DOUBLE) END)))) END AS corr FROM wine_samples
