-- The measurements outside their kind's fences.
WITH cells AS (
    SELECT sample_id, kind, column_name, if(isfinite(measured), measured, NULL) AS value
    FROM (SELECT * REPLACE (quality::DOUBLE AS quality) FROM wine_samples)
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        alcohol, volatile_acidity, citric_acid, sulphates, density, residual_sugar, chlorides, ph
    ))
), quartiles AS (
    SELECT kind, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY ALL
)
SELECT sample_id, column_name, kind, value, round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
FROM cells JOIN quartiles USING (kind, column_name)
WHERE value < low OR value > high
