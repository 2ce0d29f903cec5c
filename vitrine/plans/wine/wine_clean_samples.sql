-- The distinct samples without gaps or outliers in their kind's features.
WITH cells AS (
    SELECT sample_id, kind, column_name, if(isfinite(measured), measured, NULL) AS value
    FROM (SELECT * REPLACE (quality::DOUBLE AS quality) FROM wine_samples)
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        alcohol, volatile_acidity, citric_acid, sulphates, density, residual_sugar, chlorides, ph
    ))
), originals AS (
    SELECT min(sample_id) AS sample_id, kind, quality, count(*) AS copies
    FROM (SELECT sample_id, list(value ORDER BY column_name) AS readings FROM cells GROUP BY sample_id)
    JOIN wine_samples USING (sample_id)
    WHERE quality IS NOT NULL
    GROUP BY kind, quality, readings
), features AS (
    SELECT * FROM originals JOIN cells USING (sample_id, kind)
    WHERE (kind = 'red' AND column_name IN ('sulphates', 'alcohol', 'citric_acid', 'volatile_acidity'))
        OR (kind = 'white' AND column_name IN ('density', 'alcohol', 'residual_sugar', 'volatile_acidity', 'chlorides'))
    QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY sample_id)
), quartiles AS (
    SELECT kind, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM features GROUP BY ALL
)
SELECT sample_id, kind, quality, copies
FROM features JOIN quartiles USING (kind, column_name)
GROUP BY sample_id, kind, quality, copies
HAVING bool_and(value BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9))
