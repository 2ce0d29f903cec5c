-- The pairs of distinct descriptions with a cosine of at least 0.8.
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
), descriptions AS (
    SELECT * FROM (SELECT min(item_id) AS item_id, count(*) AS members FROM items GROUP BY list_sort(tokens))
    JOIN vectors USING (item_id)
)
SELECT a.item_id AS left_id, b.item_id AS right_id, sum(a.unit_weight * b.unit_weight) AS score,
    a.members * b.members AS item_pairs
FROM descriptions a JOIN descriptions b ON a.token = b.token AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.members, b.members
HAVING round(score, 6) >= 0.8
