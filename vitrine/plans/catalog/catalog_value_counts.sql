-- Each attribute's values by frequency, with style lists taken apart.
WITH cells AS (
    SELECT item_id, unnest(['style', 'category', 'material', 'detail']) AS column_name,
        unnest([style, category, material, detail]) AS whole
    FROM garment_catalog
), pieces AS (
    SELECT item_id, column_name,
        unnest(if(column_name = 'style', string_split(replace(whole, ' ', ''), ','), [whole])) AS value
    FROM cells
    WHERE whole NOT IN ('', '-1')
)
SELECT column_name, value, count(DISTINCT item_id) AS items,
    row_number() OVER (PARTITION BY column_name ORDER BY count(DISTINCT item_id) DESC, value)::INTEGER AS rank
FROM pieces
WHERE value <> ''
GROUP BY column_name, value
