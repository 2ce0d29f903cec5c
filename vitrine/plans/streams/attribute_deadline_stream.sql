-- Each picked garment's answers two seconds after its post, and the number of replies that came later.
WITH picks AS (
    SELECT DISTINCT image_id, if(class_id BETWEEN 6 AND 8, 'bottom', 'top') AS slot
    FROM detections
    WHERE score > 0.5 AND class_id BETWEEN 0 AND 12
        AND (class_id NOT BETWEEN 6 AND 8 OR trunc((trunc(y1) + trunc(y2)) / 2) > 600)
), requests AS (
    SELECT DISTINCT post_id, image_id, slot, ts, ts + INTERVAL 2 SECOND AS deadline
    FROM form_posts JOIN picks USING (image_id)
    WHERE route = 'photo'
), replies AS (
    SELECT DISTINCT post_id, slot, msg_id, topic, received, payload, received > deadline AS late
    FROM requests JOIN broker_messages USING (image_id, slot)
    WHERE topic IN ('style', 'texture', 'detail') AND payload <> '' AND received >= requests.ts
), counted AS (
    SELECT *, NOT late AND row_number() OVER (PARTITION BY post_id, slot, topic ORDER BY received, msg_id) = 1 AS counts
    FROM replies
)
SELECT post_id, slot, deadline::TIMESTAMPTZ AS deadline,
    CASE count(*) FILTER (counts) WHEN 0 THEN 'unanswered' WHEN 3 THEN 'complete' ELSE 'partial' END AS status,
    max(payload) FILTER (counts AND topic = 'style') AS style,
    max(payload) FILTER (counts AND topic = 'texture') AS texture,
    max(payload) FILTER (counts AND topic = 'detail') AS detail,
    if(count(*) FILTER (counts) = 3, epoch_us(max(received) FILTER (counts)) - epoch_us(ts), NULL) AS wait_us,
    count(*) FILTER (late) AS late_replies
FROM requests LEFT JOIN counted USING (post_id, slot)
GROUP BY post_id, slot, ts, deadline
