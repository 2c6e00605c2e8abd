SELECT app_id, executor_id, report_ts, kind, name, COLUMNS('^(min|max|mean|stddev|median|p[0-9]+)$') / 1e9
FROM {{distinct_snapshots}} WHERE kind IN ('histogram', 'timer')
