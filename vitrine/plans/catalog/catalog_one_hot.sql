-- The indicators that are 1 for each catalog row, numbered by name.
WITH cells AS (
    SELECT item_id, unnest(['category_', 'material_', 'style_']) AS prefix, unnest([category, material, style]) AS value
    FROM garment_catalog
), indicators AS (
    SELECT DISTINCT item_id, prefix || value AS name, (dense_rank() OVER (ORDER BY prefix || value) - 1)::INTEGER AS place
    FROM cells
    WHERE value NOT IN ('', '-1')
), encoded AS (
    SELECT item_id, list(name ORDER BY place) AS names, list(place ORDER BY place) AS positions
    FROM indicators
    GROUP BY item_id
)
SELECT item_id, coalesce(names, []) AS names, coalesce(positions, []) AS positions,
    (SELECT count(DISTINCT name) FROM indicators)::INTEGER AS size
FROM (SELECT DISTINCT item_id FROM garment_catalog) LEFT JOIN encoded USING (item_id)
