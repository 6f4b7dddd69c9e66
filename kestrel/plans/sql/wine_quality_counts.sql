-- Samples per quality score.
SELECT quality, CAST(count(*) AS BIGINT) AS cnt FROM wine_samples GROUP BY quality ORDER BY quality NULLS FIRST
