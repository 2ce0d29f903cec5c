-- The user list with a picture flag, marking the newest user of each name.
SELECT id, user_code, username, age,
    if(image_path IS NULL OR regexp_full_match(image_path, '(?s)None| *|.*/'), 0, 1) AS image_flag,
    id = max(id) OVER (PARTITION BY username) AS latest
FROM registered_users
