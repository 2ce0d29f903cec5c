-- Repeats, nulls, placeholders and vocabulary size per segment and column.
WITH cells AS (
    SELECT segment, item_id,
        unnest(['file_id', 'style_folder', 'style', 'category', 'material', 'detail']) AS column_name,
        unnest(['#' || file_id, style_folder, style, category, material, detail]) AS value
    FROM garment_catalog
)
SELECT segment, column_name, count(*) AS stored_rows, count(DISTINCT item_id) AS items,
    count(DISTINCT item_id) FILTER (value IS NULL) AS null_values,
    count(DISTINCT item_id) FILTER (value IN ('', '-1')) AS placeholders,
    count(DISTINCT value) FILTER (value NOT IN ('', '-1')) AS distinct_values
FROM cells
GROUP BY segment, column_name
