-- Where each label file would go, and which would overwrite each other.
WITH moves AS (
    SELECT path AS src, 'label/' || regexp_replace(split_part(path, '/', -1), '\.xml\.txt$', '.txt') AS dst, content
    FROM dataset_files
    WHERE regexp_matches(path, '^cars/[^/]*/labels/') AND NOT ends_with(path, '/.DS_Store')
)
SELECT src, dst, count(*) OVER target > 1 AS collides, count(DISTINCT content) OVER target > 1 AS conflict
FROM moves
WINDOW target AS (PARTITION BY dst)
