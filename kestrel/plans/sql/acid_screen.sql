-- High citric acid, low volatile acidity, best quality first.
SELECT * FROM wine_samples
WHERE citric_acid > 0.5 AND volatile_acidity < 0.4
ORDER BY quality DESC NULLS LAST
