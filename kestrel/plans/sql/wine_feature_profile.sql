-- Completeness and range of each measurement and of quality.
SELECT 'fixed_acidity' AS column_name, CAST(count(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) THEN CAST(fixed_acidity AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) THEN CAST(fixed_acidity AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) THEN CAST(fixed_acidity AS DOUBLE) END) AS mean, min(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) THEN CAST(fixed_acidity AS DOUBLE) END) AS min, max(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) THEN CAST(fixed_acidity AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, CAST(count(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) THEN CAST(volatile_acidity AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) THEN CAST(volatile_acidity AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) THEN CAST(volatile_acidity AS DOUBLE) END) AS mean, min(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) THEN CAST(volatile_acidity AS DOUBLE) END) AS min, max(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) THEN CAST(volatile_acidity AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, CAST(count(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) THEN CAST(citric_acid AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) THEN CAST(citric_acid AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) THEN CAST(citric_acid AS DOUBLE) END) AS mean, min(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) THEN CAST(citric_acid AS DOUBLE) END) AS min, max(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(citric_acid) THEN CAST(citric_acid AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, CAST(count(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) THEN CAST(residual_sugar AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) THEN CAST(residual_sugar AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) THEN CAST(residual_sugar AS DOUBLE) END) AS mean, min(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) THEN CAST(residual_sugar AS DOUBLE) END) AS min, max(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) THEN CAST(residual_sugar AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, CAST(count(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) THEN CAST(chlorides AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) THEN CAST(chlorides AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) THEN CAST(chlorides AS DOUBLE) END) AS mean, min(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) THEN CAST(chlorides AS DOUBLE) END) AS min, max(CASE WHEN chlorides IS NOT NULL AND NOT isnan(chlorides) THEN CAST(chlorides AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, CAST(count(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS mean, min(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS min, max(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) THEN CAST(free_sulfur_dioxide AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, CAST(count(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS mean, min(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS min, max(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) THEN CAST(total_sulfur_dioxide AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, CAST(count(CASE WHEN density IS NOT NULL AND NOT isnan(density) THEN CAST(density AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN density IS NOT NULL AND NOT isnan(density) THEN CAST(density AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN density IS NOT NULL AND NOT isnan(density) THEN CAST(density AS DOUBLE) END) AS mean, min(CASE WHEN density IS NOT NULL AND NOT isnan(density) THEN CAST(density AS DOUBLE) END) AS min, max(CASE WHEN density IS NOT NULL AND NOT isnan(density) THEN CAST(density AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, CAST(count(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) THEN CAST(ph AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) THEN CAST(ph AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) THEN CAST(ph AS DOUBLE) END) AS mean, min(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) THEN CAST(ph AS DOUBLE) END) AS min, max(CASE WHEN ph IS NOT NULL AND NOT isnan(ph) THEN CAST(ph AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, CAST(count(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) THEN CAST(sulphates AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) THEN CAST(sulphates AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) THEN CAST(sulphates AS DOUBLE) END) AS mean, min(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) THEN CAST(sulphates AS DOUBLE) END) AS min, max(CASE WHEN sulphates IS NOT NULL AND NOT isnan(sulphates) THEN CAST(sulphates AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, CAST(count(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) THEN CAST(alcohol AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) THEN CAST(alcohol AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) THEN CAST(alcohol AS DOUBLE) END) AS mean, min(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) THEN CAST(alcohol AS DOUBLE) END) AS min, max(CASE WHEN alcohol IS NOT NULL AND NOT isnan(alcohol) THEN CAST(alcohol AS DOUBLE) END) AS max FROM wine_samples
UNION ALL
SELECT 'quality' AS column_name, CAST(count(CASE WHEN quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) AS BIGINT) AS present, CAST(count(*) - count(CASE WHEN quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) AS BIGINT) AS missing, avg(CASE WHEN quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) AS mean, min(CASE WHEN quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) AS min, max(CASE WHEN quality IS NOT NULL THEN CAST(quality AS DOUBLE) END) AS max FROM wine_samples
