-- Files by top folder, extension and true format.
SELECT regexp_extract(path, '^([^/]*)/', 1) AS root, regexp_extract(path, '\.([^./]*)$', 1) AS extension,
    CASE
        WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
        WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
        ELSE 'other'
    END AS format,
    count(*) AS files, sum(octet_length(content))::BIGINT AS total_bytes, max(modified) AS newest
FROM dataset_files
WHERE split_part(path, '/', -1) <> '.DS_Store'
GROUP BY ALL
