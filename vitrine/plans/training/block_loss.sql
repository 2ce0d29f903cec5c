-- Mean training loss per block of 2,000 steps.
WITH blocks AS (
    SELECT run_id, epoch, step // 2000 AS block, count(*)::INTEGER AS steps, avg(loss) FILTER (isfinite(loss)) AS mean_loss
    FROM (SELECT DISTINCT run_id, epoch, step, loss FROM training_steps WHERE phase = 'train')
    GROUP BY ALL
)
SELECT *, steps = 2000 AND mean_loss IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM blocks earlier
    WHERE earlier.run_id = later.run_id AND earlier.steps = 2000 AND earlier.mean_loss - later.mean_loss <= 1e-9
        AND (earlier.epoch < later.epoch OR (earlier.epoch = later.epoch AND earlier.block < later.block))
) AS new_best
FROM blocks later
