-- The garments that all three classifiers have answered for.
WITH replies AS (
    SELECT * FROM broker_messages
    WHERE topic IN ('style', 'texture', 'detail') AND image_id IS NOT NULL AND slot IS NOT NULL AND payload <> ''
    QUALIFY row_number() OVER (PARTITION BY image_id, slot, topic ORDER BY received, msg_id) = 1
)
SELECT image_id, slot, max(payload) FILTER (topic = 'style') AS style, max(payload) FILTER (topic = 'texture') AS texture,
    max(payload) FILTER (topic = 'detail') AS detail, max(received) AS completed,
    epoch_us(max(received)) - epoch_us(min(received)) AS wait_us
FROM replies
GROUP BY image_id, slot
HAVING count(*) = 3
