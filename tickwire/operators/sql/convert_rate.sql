SELECT app_id, executor_id, report_ts, kind, name, COLUMNS('_rate$') * 3600
FROM {{distinct_snapshots}} WHERE kind IN ('meter', 'timer')
