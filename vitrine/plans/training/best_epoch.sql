-- Each run's best validation accuracy as the epochs go by.
WITH logged AS (
    SELECT run_id, epoch, phase, unnest(labels) AS label, unnest(logits)::DOUBLE[] AS outputs
    FROM (SELECT DISTINCT ON (run_id, epoch, phase, step) * FROM training_steps)
), scored AS (
    SELECT *, list_position(outputs, list_max(outputs)) - 1 AS predicted
    FROM logged
    WHERE label BETWEEN 0 AND 9 AND len(outputs) = 10 AND len([x FOR x IN outputs IF isfinite(x)]) = 10
), epochs AS (
    SELECT run_id, epoch, count(*) FILTER (label = predicted) / count(*) AS accuracy
    FROM scored
    WHERE phase = 'valid'
    GROUP BY run_id, epoch
), running AS (
    SELECT *, max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch) AS best_accuracy FROM epochs
)
SELECT *, min(epoch) OVER (PARTITION BY run_id, best_accuracy) AS best_epoch,
    row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, epoch) = 1 AS chosen
FROM running
