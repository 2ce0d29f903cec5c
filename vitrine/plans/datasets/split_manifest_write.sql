-- The images that the training and validation manifests list.
SELECT path, split_part(path, '/', 4) AS split, count(*) OVER (PARTITION BY split_part(path, '/', 4)) AS split_files
FROM dataset_files
WHERE regexp_full_match(path, 'cars/[^/]*/images/(train|valid)/[^/.][^/]*\.jpg')
