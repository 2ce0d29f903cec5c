-- The time between steps and since each run's start.
WITH timed AS (
    SELECT run_id, epoch, phase, step, clock - lag(clock) OVER run AS duration_us,
        greatest(clock - first_value(clock) OVER run, 0) // 1000000 AS passed
    FROM (SELECT DISTINCT run_id, epoch, phase, step, epoch_us(ts) AS clock FROM training_steps)
    WINDOW run AS (PARTITION BY run_id ORDER BY epoch, phase = 'valid', step)
)
SELECT run_id, epoch, phase, step, duration_us, (passed // 60) || 'm ' || (passed % 60) || 's' AS elapsed FROM timed
