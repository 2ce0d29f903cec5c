-- The kiosk's base64 uploads, decoded and checked.
WITH texts AS (
    SELECT DISTINCT post_id, nullif(replace(replace(form.image, chr(13), ''), chr(10), ''), '') AS text
    FROM form_posts
    WHERE route = 'photo'
), decoded AS (
    SELECT *,
        from_base64(if(regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}') AND length(text) % 4 = 0, text, NULL)) AS content
    FROM texts
)
SELECT post_id,
    CASE
        WHEN text IS NULL THEN 'missing'
        WHEN content IS NULL THEN 'invalid'
        WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
        WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
        ELSE 'not_image'
    END AS status,
    octet_length(content) AS size, md5(content) AS digest, to_base64(content) AS encoded
FROM decoded
