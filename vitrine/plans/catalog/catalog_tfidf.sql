-- Unit-length TF-IDF weights of the complete catalog items.
WITH items AS (
    SELECT DISTINCT item_id, string_split(style || ' ' || category || ' ' || material, ' ') AS tokens
    FROM garment_catalog
    WHERE file_id IS NOT NULL AND style_folder NOT IN ('', '-1') AND style NOT IN ('', '-1')
        AND category NOT IN ('', '-1') AND material NOT IN ('', '-1') AND detail NOT IN ('', '-1')
), terms AS (
    SELECT item_id, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT item_id, unnest(tokens) AS token FROM items)
    GROUP BY item_id, token
), weights AS (
    SELECT *, tf * ln(((SELECT count(*) FROM items) + 1) / (df + 1)) AS weight FROM terms
), vectors AS (
    SELECT *, coalesce(weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY item_id)), 0), 0) AS unit_weight
    FROM weights
)
SELECT item_id, token, tf::INTEGER AS tf, df, weight, unit_weight FROM vectors
