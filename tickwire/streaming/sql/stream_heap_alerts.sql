SELECT seq, app_id, executor_id, ts, CASE WHEN heap_usage >= 0.9 THEN 'raised' ELSE 'cleared' END AS event, heap_usage
FROM {{heap_readings}}
WHERE received_at <= ts + INTERVAL 60 SECOND AND (heap_usage >= 0.9 OR heap_usage < 0.8)
QUALIFY event != lag(event, 1, 'cleared') OVER (PARTITION BY app_id, executor_id ORDER BY ts, seq)
