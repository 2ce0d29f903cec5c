-- Each sample's distance from its kind's median sulphates and pH.
WITH present AS (
    SELECT sample_id, kind, if(isfinite(sulphates), sulphates, NULL) AS sulphates, if(isfinite(ph), ph, NULL) AS ph
    FROM wine_samples
)
SELECT sample_id, kind, round(abs(sulphates - median(sulphates) OVER (PARTITION BY kind)), 9) AS sulphates_dev,
    round(abs(ph - median(ph) OVER (PARTITION BY kind)), 9) AS ph_dev
FROM present
