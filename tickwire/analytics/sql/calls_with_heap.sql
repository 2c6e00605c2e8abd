SELECT c.seq, c.app_id, c.executor_id, name, c.ts, long_value / 1e9 AS seconds,
       arg_max(heap_usage, (r.us, r.seq)) AS heap_usage, max(r.ts) AS heap_ts
FROM {{timed_calls}} c LEFT JOIN {{heap_readings}} r
  ON c.app_id = r.app_id AND c.executor_id = r.executor_id AND r.us BETWEEN c.us - 30000000 AND c.us
GROUP BY ALL
