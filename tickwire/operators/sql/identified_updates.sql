-- Each update that has both ids once, with plain UTC times and its name's metric.
SELECT DISTINCT * REPLACE (ts AT TIME ZONE 'UTC' AS ts, received_at AT TIME ZONE 'UTC' AS received_at),
       epoch_us(ts) AS us,
       starts_with(name, app_id || '.' || executor_id || '.') AS prefixed,
       CASE WHEN prefixed THEN name[length(app_id) + length(executor_id) + 3:] ELSE name END AS metric
FROM observations
WHERE app_id IS NOT NULL AND executor_id IS NOT NULL
