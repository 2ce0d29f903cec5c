-- Each frame's faces matched with the track list that was current when it arrived, and the estimate after every vote.
WITH messages AS (
    SELECT camera_id, received, msg_id, try_cast(payload AS JSON) AS document, document -> '$[*]' AS entries
    FROM broker_messages
    WHERE topic = 'face_inquiry'
), lists AS (
    SELECT camera_id, received, from_json(document, '[{"id": "BIGINT", "bndbox": ["BIGINT"]}]') AS tracks
    FROM messages
    WHERE json_type(document) = 'ARRAY' AND len(entries) = len([
        entry FOR entry IN entries
        IF regexp_full_match((entry -> 'id')::VARCHAR || (entry -> 'bndbox')::VARCHAR, '-?\d+\[-?\d+(,-?\d+){3}\]')
    ])
    QUALIFY row_number() OVER (PARTITION BY camera_id, received ORDER BY msg_id DESC) = 1
), frames AS (
    SELECT frame_id, frame.camera_id, frame.received, faces, tracks,
        list_reverse_sort([track.bndbox[4] FOR track IN tracks]) AS depths,
        coalesce(depths[1] - depths[2] < 10, false) AS level
    FROM (SELECT DISTINCT ON (frame_id) frame_id, camera_id, received, faces FROM camera_frames) frame
    ASOF JOIN lists ON frame.camera_id = lists.camera_id AND frame.received >= lists.received
), people AS (
    SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY track.bndbox[1], track_pos) AS from_left,
        row_number() OVER (PARTITION BY frame_id ORDER BY track.bndbox[4] DESC, track_pos) AS from_front
    FROM (SELECT frame_id, generate_subscripts(tracks, 1) - 1 AS track_pos, unnest(tracks) AS track FROM frames)
), found AS (
    SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY face.x1, face_pos) AS from_left,
        row_number() OVER (PARTITION BY frame_id ORDER BY abs(face.x2 - face.x1) DESC, face_pos) AS from_front
    FROM (SELECT frame_id, generate_subscripts(faces, 1) AS face_pos, unnest(faces) AS face FROM frames)
), votes AS (
    SELECT frame_id, track_pos, camera_id, received, track.id AS track_id,
        list_position(face.logits, list_max(face.logits)) - 1 AS class,
        least(4 * (face.y2 - face.y1), 728 - face.y2) >= 200 AND face.staff_logits[2] > face.staff_logits[1] AS emp
    FROM frames JOIN people USING (frame_id) JOIN found USING (frame_id)
    WHERE CASE
        WHEN len(faces) > len(tracks) THEN true
        WHEN level THEN people.from_left = found.from_left
        ELSE people.from_front = found.from_front AND (len(faces) = len(tracks) OR found.from_front = 1) END
    QUALIFY 1 = row_number() OVER (
        PARTITION BY frame_id, track_pos ORDER BY abs(480 * track.bndbox[1] - 800::BIGINT * face.x1), face.x1, face_pos
    )
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id, track_id ORDER BY received, frame_id, track_pos) - 1 AS earlier
    FROM votes
), cycles AS (
    SELECT *, list(10 * (class // 2)) OVER cycle AS ages, list(if(class % 2 = 0, 'F', 'M')) OVER cycle AS genders
    FROM numbered
    WINDOW cycle AS (PARTITION BY camera_id, track_id, earlier // 5 ORDER BY earlier)
), tallied AS (
    SELECT *, [len([other FOR other IN ages IF other = own]) FOR own IN ages] AS age_tallies,
        [len([other FOR other IN genders IF other = own]) FOR own IN genders] AS gender_tallies
    FROM cycles
), centred AS (
    SELECT *, ages[list_position(age_tallies, list_max(age_tallies))] AS commonest,
        ages[list_position(age_tallies, 1)] AS odd_one, list_sort(age_tallies) = [1, 2, 2, 2, 2] AS two_pairs,
        CASE
            WHEN two_pairs THEN (list_sum(ages) - odd_one) / 4
            WHEN list_max(age_tallies) = 1 THEN list_median(ages)
            ELSE commonest END AS centre
    FROM tallied
)
SELECT frame_id, track_pos::INTEGER AS track_pos, camera_id, track_id, len(ages)::INTEGER AS vote_no,
    genders[list_position(gender_tallies, list_max(gender_tallies))] AS gender,
    CASE
        WHEN two_pairs THEN (odd_one * (1 - abs(centre - odd_one) / 100) + 2 * centre) / 3
        WHEN len(ages) IN (3, 5) THEN list_avg([own * (1 - abs(centre - own) / 100) FOR own IN ages])
        ELSE commonest END AS age,
    emp::INTEGER AS emp
FROM centred
