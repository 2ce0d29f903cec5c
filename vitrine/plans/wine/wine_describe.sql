-- Summary statistics per kind and column.
WITH cells AS (
    SELECT sample_id, kind, column_name, if(isfinite(measured), measured, NULL) AS value
    FROM (SELECT * REPLACE (quality::DOUBLE AS quality) FROM wine_samples)
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        alcohol, volatile_acidity, citric_acid, sulphates, density, residual_sugar, chlorides, ph, quality
    ))
)
SELECT kind, column_name, count(value) AS n, count(*) - count(value) AS missing, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM cells
GROUP BY kind, column_name
