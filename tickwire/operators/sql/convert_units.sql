SELECT app_id, executor_id, report_ts, kind, name, count,
       CASE WHEN kind != 'meter' THEN COLUMNS('^(min|max|mean|stddev|median|p[0-9]+)$') / 1e6 END,
       CASE WHEN kind != 'histogram' THEN COLUMNS('_rate$') * 60 END
FROM {{distinct_snapshots}} WHERE kind IN ('histogram', 'meter', 'timer')
