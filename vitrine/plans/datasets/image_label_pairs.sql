-- Car images and label files side by side.
WITH files AS (
    SELECT path, split_part(path, '/', 2) AS lot, split_part(path, '/', 4) AS split,
        split_part(split_part(path, '/', 5), '.', 1) AS stem
    FROM dataset_files
), pictures AS (
    SELECT lot, split, stem, count(*) AS images, min(path) AS image_path
    FROM files
    WHERE regexp_full_match(path, 'cars/[^/]*/images/[^/]*/[^/]*\.jpg')
    GROUP BY ALL
), texts AS (
    SELECT lot, split, stem, count(*) AS label_files, min(path) AS label_path
    FROM files
    WHERE regexp_full_match(path, 'cars/[^/]*/labels/[^/]*/[^/]*\.txt') AND NOT ends_with(path, '/classes.txt')
    GROUP BY ALL
)
SELECT lot, split, stem, coalesce(images, 0)::INTEGER AS images, coalesce(label_files, 0)::INTEGER AS label_files,
    image_path, label_path,
    CASE WHEN image_path IS NULL THEN 'no_image' WHEN label_path IS NULL THEN 'no_label' ELSE 'paired' END AS status
FROM pictures FULL JOIN texts USING (lot, split, stem)
