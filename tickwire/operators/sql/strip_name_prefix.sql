SELECT DISTINCT app_id, executor_id, name,
       CASE WHEN starts_with(name, prefix) THEN name[length(prefix) + 1:] ELSE name END AS metric,
       CASE WHEN length(name) >= length(prefix) THEN name[length(prefix) + 1:] END AS blind_metric
FROM (SELECT *, app_id || '.' || executor_id || '.' AS prefix FROM snapshots)
