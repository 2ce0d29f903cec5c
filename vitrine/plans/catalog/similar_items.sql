-- Every item's five nearest others, found by scoring all pairs.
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
), products AS (
    SELECT a.item_id, b.item_id AS other_id, sum(a.unit_weight * b.unit_weight) AS score
    FROM vectors a JOIN vectors b USING (token)
    GROUP BY a.item_id, b.item_id
), pairs AS (
    SELECT a.item_id, b.item_id AS other_id, coalesce(p.score, 0) AS score
    FROM items a JOIN items b ON a.item_id <> b.item_id
    LEFT JOIN products p ON p.item_id = a.item_id AND p.other_id = b.item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, other_id)::INTEGER AS rank,
    other_id, score
FROM pairs
QUALIFY rank <= 5
