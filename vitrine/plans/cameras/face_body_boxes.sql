-- The face and body crops of each face.
WITH found AS (
    SELECT frame_id, (generate_subscripts(faces, 1) - 1)::INTEGER AS face_pos, unnest(faces) AS face
    FROM (SELECT DISTINCT ON (frame_id) frame_id, faces FROM camera_frames)
), measured AS (
    SELECT frame_id, face_pos, face.*, trunc(1.5 * (face.x2 - face.x1))::INTEGER AS margin FROM found
)
SELECT frame_id, face_pos,
    [greatest(x1 - 10, 0), greatest(y1 - 10, 0), least(x2 + 10, 554), least(y2 + 10, 728)] AS face_box,
    [greatest(x1 - margin, 0), y2, least(x2 + margin, 554), least(y2 + 4 * (y2 - y1), 728)] AS body_box,
    body_box[4] - body_box[2] >= 200 AS scored,
    (scored AND staff_logits[2] > staff_logits[1])::INTEGER AS emp
FROM measured
