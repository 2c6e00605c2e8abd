SELECT app_id, executor_id, name, report_ts, m1_rate, m5_rate, m15_rate
FROM {{identified_states}} WHERE kind = 'meter'
