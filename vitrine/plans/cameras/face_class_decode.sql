-- Each face's classes from the most to the least likely.
WITH found AS (
    SELECT frame_id, (generate_subscripts(faces, 1) - 1)::INTEGER AS face_pos, unnest(faces) AS face
    FROM (SELECT DISTINCT ON (frame_id) frame_id, faces FROM camera_frames)
), classes AS (
    SELECT frame_id, face_pos, unnest(range(14))::INTEGER AS class, unnest(face.logits)::DOUBLE AS logit,
        list_max(face.logits)::DOUBLE AS peak
    FROM found
), ranked AS (
    SELECT frame_id, face_pos, 1 / sum(exp(logit - peak)) AS probability, list(class ORDER BY logit DESC, class) AS ranking
    FROM classes
    GROUP BY frame_id, face_pos
)
SELECT frame_id, face_pos, 10 * (ranking[1] // 2) AS age, if(ranking[1] % 2 = 0, 'F', 'M') AS gender, probability, ranking
FROM ranked
