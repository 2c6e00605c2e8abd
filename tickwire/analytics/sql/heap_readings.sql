SELECT seq, app_id, executor_id, ts, us, received_at, double_value AS heap_usage
FROM {{identified_updates}}
WHERE kind = 'gauge' AND prefixed AND metric = 'jvm.heap.usage' AND isfinite(double_value)
