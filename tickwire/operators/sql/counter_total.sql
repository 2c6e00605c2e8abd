SELECT app_id, executor_id, name, report_ts, count AS total, updates
FROM {{identified_states}} WHERE kind = 'counter'
