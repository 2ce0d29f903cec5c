-- Cross-entropy and accuracy per run, epoch and phase.
WITH logged AS (
    SELECT run_id, epoch, phase, unnest(labels) AS label, unnest(logits)::DOUBLE[] AS outputs
    FROM (SELECT DISTINCT ON (run_id, epoch, phase, step) * FROM training_steps)
), scored AS (
    SELECT *, list_position(outputs, list_max(outputs)) - 1 AS predicted
    FROM logged
    WHERE label BETWEEN 0 AND 9 AND len(outputs) = 10 AND len([x FOR x IN outputs IF isfinite(x)]) = 10
)
SELECT run_id, epoch, phase, count(*) AS samples, count(*) FILTER (label = predicted) AS correct,
    avg(ln(list_sum([exp(x - list_max(outputs)) FOR x IN outputs])) + list_max(outputs) - outputs[label + 1]) AS loss,
    correct / samples AS accuracy
FROM scored
GROUP BY run_id, epoch, phase
