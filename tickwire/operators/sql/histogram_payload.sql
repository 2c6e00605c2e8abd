SELECT * EXCLUDE (kind, rate_mean, rate_1m, rate_5m, rate_15m) FROM {{payload_fields}} WHERE kind = 'histogram'
