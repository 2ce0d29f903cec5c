-- True against predicted classes in each run's last validation pass.
WITH logged AS (
    SELECT run_id, epoch, phase, unnest(labels) AS label, unnest(logits)::DOUBLE[] AS outputs
    FROM (SELECT DISTINCT ON (run_id, epoch, phase, step) * FROM training_steps)
), scored AS (
    SELECT *, list_position(outputs, list_max(outputs)) - 1 AS predicted
    FROM logged
    WHERE label BETWEEN 0 AND 9 AND len(outputs) = 10 AND len([x FOR x IN outputs IF isfinite(x)]) = 10
), final AS (
    SELECT * FROM scored WHERE phase = 'valid' QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
), classes AS (
    SELECT run_id, label AS class FROM final UNION SELECT run_id, predicted FROM final
), cells AS (
    SELECT a.run_id, a.class AS true_class, b.class AS predicted_class, count(final.label) AS samples
    FROM classes a JOIN classes b USING (run_id)
    LEFT JOIN final ON final.run_id = a.run_id AND final.label = a.class AND final.predicted = b.class
    GROUP BY ALL
)
SELECT *, samples / nullif(sum(samples) OVER (PARTITION BY run_id, true_class), 0) AS share FROM cells
