-- The most central top and bottom of each kiosk picture, with the classifiers' first answers.
WITH replies AS (
    SELECT * FROM broker_messages
    WHERE topic IN ('style', 'texture', 'detail') AND image_id IS NOT NULL AND slot IS NOT NULL AND payload <> ''
    QUALIFY row_number() OVER (PARTITION BY image_id, slot, topic ORDER BY received, msg_id) = 1
), centres AS (
    SELECT image_id, det_idx, if(class_id BETWEEN 6 AND 8, 'bottom', 'top') AS slot,
        trunc((trunc(x1) + trunc(x2)) / 2)::INTEGER AS cx, trunc((trunc(y1) + trunc(y2)) / 2)::INTEGER AS cy
    FROM detections
    WHERE score > 0.5 AND class_id BETWEEN 0 AND 12
), picks AS (
    SELECT * FROM centres
    WHERE slot = 'top' OR cy > 600
    QUALIFY row_number() OVER (PARTITION BY image_id, slot ORDER BY abs(cx - 960), det_idx) = 1
), answers AS (
    SELECT image_id, slot, max(payload) FILTER (topic = 'style') AS style,
        max(payload) FILTER (topic = 'texture') AS texture, max(payload) FILTER (topic = 'detail') AS detail
    FROM replies
    GROUP BY image_id, slot
), slots AS (
    SELECT DISTINCT post_id, image_id, unnest(['top', 'bottom']) AS slot FROM form_posts WHERE route = 'photo'
)
SELECT post_id, slot, det_idx, if(det_idx IS NULL, '', if(slot = 'top', '상의', '하의')) AS category,
    if(det_idx IS NULL, '(0,0)', '(' || cx || ', ' || cy || ')') AS coordinate, if(det_idx IS NULL, '', style) AS style,
    if(det_idx IS NULL, '', texture) AS texture, if(det_idx IS NULL, '', detail) AS detail
FROM slots LEFT JOIN picks USING (image_id, slot) LEFT JOIN answers USING (image_id, slot)
