SELECT app_id, executor_id, report_ts, name, count, rate_mean, rate_1m, rate_5m, rate_15m
FROM {{payload_fields}} WHERE kind = 'meter'
