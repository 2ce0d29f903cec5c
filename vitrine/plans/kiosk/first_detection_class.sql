-- Each uploaded picture's first detection.
WITH firsts AS (
    SELECT image_id, min(det_idx) AS det_idx, arg_min(class_id, det_idx) AS class_id, arg_min(score, det_idx) AS score,
        count(DISTINCT det_idx) AS found
    FROM detections
    GROUP BY image_id
)
SELECT DISTINCT post_id, det_idx,
    CASE WHEN class_id >= 0 THEN [
        'short_sleeved_shirt', 'long_sleeved_shirt', 'short_sleeved_outwear', 'long_sleeved_outwear', 'vest', 'sling',
        'shorts', 'trousers', 'skirt', 'short_sleeved_dress', 'long_sleeved_dress', 'vest_dress', 'sling_dress'
    ][class_id + 1] END AS class_name,
    score, coalesce(found, 0)::INTEGER AS found
FROM form_posts LEFT JOIN firsts USING (image_id)
WHERE route = 'photo'
