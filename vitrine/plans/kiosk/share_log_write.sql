-- The lines of the daily share log, in Seoul time.
WITH shares AS (
    SELECT DISTINCT post_id, make_timestamp(epoch_us(ts)) + INTERVAL 9 HOUR AS clock, form.email AS email
    FROM form_posts
    WHERE route = 'share' AND form.email <> ''
)
SELECT post_id, clock::DATE AS day, strftime(clock, '%Y-%m-%d %H:%M:%S.%f') || ' : ' || email AS line FROM shares
