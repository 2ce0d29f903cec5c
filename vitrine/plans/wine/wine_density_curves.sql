-- Gaussian density curves, with every value counted at every point.
WITH cells AS (
    SELECT sample_id, kind, column_name, if(isfinite(measured), measured, NULL) AS value
    FROM (SELECT * REPLACE (quality::DOUBLE AS quality) FROM wine_samples)
    UNPIVOT INCLUDE NULLS (measured FOR column_name IN (
        alcohol, volatile_acidity, citric_acid, sulphates, density, residual_sugar, chlorides, ph, quality
    ))
), spreads AS (
    SELECT kind, column_name, min(value) AS lowest, max(value) - min(value) AS span,
        stddev_samp(value) * pow(count(value), -0.2) AS bandwidth
    FROM cells
    GROUP BY kind, column_name
    HAVING span > 0
), grid AS (
    SELECT *, lowest - span / 2 + 2 * span * point / 999 AS place FROM (SELECT *, unnest(range(1000)) AS point FROM spreads)
), curves AS (
    SELECT kind, column_name, point, place,
        avg(exp(-0.5 * pow((place - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS height
    FROM grid JOIN cells USING (kind, column_name)
    GROUP BY ALL
)
SELECT kind, column_name, point::INTEGER AS point, round(place, 9) AS x, if(height < 1e-12, 0, height) AS density
FROM curves
