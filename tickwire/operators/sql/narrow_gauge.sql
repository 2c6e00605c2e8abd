SELECT app_id, executor_id, report_ts, name, double_value, {{narrowed_double_value}} AS narrowed
FROM {{distinct_snapshots}} WHERE kind = 'gauge' AND double_value IS NOT NULL
