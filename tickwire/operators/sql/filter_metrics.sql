SELECT DISTINCT * EXCLUDE (received_at) REPLACE (ts AT TIME ZONE 'UTC' AS ts)
FROM observations
WHERE kind = 'timer' OR (kind = 'gauge' AND contains(name, '.jvm.') AND NOT contains(name, '.pools.'))
