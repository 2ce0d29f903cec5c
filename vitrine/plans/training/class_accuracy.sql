-- The accuracy of each run's last validation pass, per class and overall.
WITH logged AS (
    SELECT run_id, epoch, phase, unnest(labels) AS label, unnest(logits)::DOUBLE[] AS outputs
    FROM (SELECT DISTINCT ON (run_id, epoch, phase, step) * FROM training_steps)
), scored AS (
    SELECT *, list_position(outputs, list_max(outputs)) - 1 AS predicted
    FROM logged
    WHERE label BETWEEN 0 AND 9 AND len(outputs) = 10 AND len([x FOR x IN outputs IF isfinite(x)]) = 10
), final AS (
    SELECT * FROM scored WHERE phase = 'valid' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
)
SELECT run_id,
    coalesce(['plane', 'car', 'bird', 'cat', 'deer', 'dog', 'frog', 'horse', 'ship', 'truck'][label + 1], 'all') AS class_name,
    epoch, count(*) AS samples, sum(hit)::BIGINT AS correct,
    if(label IS NULL, 100 * correct // samples, 100 * correct / samples) AS percent
FROM (SELECT *, (label = predicted)::INTEGER AS hit FROM final)
GROUP BY run_id, epoch, ROLLUP (label)
