SELECT *, coalesce(long_value::DOUBLE, double_value) AS value
FROM {{identified_updates}} WHERE kind = 'gauge' AND isfinite(value)
