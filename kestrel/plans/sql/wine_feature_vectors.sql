-- Cleaned, complete samples with the eleven measurements as one ordered list.
SELECT sample_id, CAST([fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol] AS DOUBLE[]) AS features, quality
FROM wine_samples
WHERE quality IS NOT NULL AND alcohol > 0 AND ph > 0 AND fixed_acidity IS NOT NULL AND NOT isnan(fixed_acidity) AND volatile_acidity IS NOT NULL AND NOT isnan(volatile_acidity) AND citric_acid IS NOT NULL AND NOT isnan(citric_acid) AND residual_sugar IS NOT NULL AND NOT isnan(residual_sugar) AND chlorides IS NOT NULL AND NOT isnan(chlorides) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(free_sulfur_dioxide) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(total_sulfur_dioxide) AND density IS NOT NULL AND NOT isnan(density) AND ph IS NOT NULL AND NOT isnan(ph) AND sulphates IS NOT NULL AND NOT isnan(sulphates) AND alcohol IS NOT NULL AND NOT isnan(alcohol)
