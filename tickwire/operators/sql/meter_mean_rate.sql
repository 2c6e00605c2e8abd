SELECT app_id, executor_id, name, report_ts, started_at, count, mean_rate
FROM {{identified_states}} WHERE kind = 'meter'
