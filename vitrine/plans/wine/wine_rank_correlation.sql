-- Spearman's correlation of each measurement with quality.
WITH cells AS (
    SELECT sample_id, kind, column_name, if(isfinite(measured), measured, NULL) AS value
    FROM (SELECT * REPLACE (quality::DOUBLE AS quality) FROM wine_samples)
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        alcohol, volatile_acidity, citric_acid, sulphates, density, residual_sugar, chlorides, ph
    ))
), ranks AS (
    SELECT kind, column_name,
        rank() OVER (PARTITION BY kind, column_name ORDER BY value)
            + (count(*) OVER (PARTITION BY kind, column_name, value) - 1) / 2 AS x,
        rank() OVER (PARTITION BY kind, column_name ORDER BY quality)
            + (count(*) OVER (PARTITION BY kind, column_name, quality) - 1) / 2 AS y
    FROM cells JOIN wine_samples USING (sample_id, kind)
    WHERE value IS NOT NULL AND quality IS NOT NULL
), correlated AS (
    SELECT kind, column_name, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM (SELECT DISTINCT kind, column_name FROM cells) LEFT JOIN ranks USING (kind, column_name)
    GROUP BY kind, column_name
)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY round(correlation, 9) NULLS LAST, column_name)::INTEGER AS position
FROM correlated
