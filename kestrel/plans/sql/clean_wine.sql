-- Wine samples with a quality score and positive alcohol and pH.
SELECT * FROM wine_samples WHERE quality IS NOT NULL AND alcohol > 0 AND ph > 0
