SELECT app_id, executor_id, name, report_ts, read_at, long_value, double_value, json_value
FROM {{identified_states}} WHERE kind = 'gauge'
