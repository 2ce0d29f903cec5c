-- Pearson's correlation of every pair of columns per kind.
WITH cells AS (
    SELECT sample_id, kind, column_name, if(isfinite(measured), measured, NULL) AS value
    FROM (SELECT * REPLACE (quality::DOUBLE AS quality) FROM wine_samples)
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        alcohol, volatile_acidity, citric_acid, sulphates, density, residual_sugar, chlorides, ph, quality
    ))
), pairs AS (
    SELECT a.kind, a.column_name AS column_a, b.column_name AS column_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b USING (sample_id)
)
SELECT kind, column_a, column_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY kind, column_a, column_b
