SELECT metric, ts::DATE AS call_day,
       row_number() OVER (PARTITION BY metric, call_day ORDER BY long_value DESC, seq)::INT AS place,
       seq, app_id, executor_id, ts, long_value / 1e9 AS seconds, count(*) OVER (PARTITION BY metric, call_day) AS calls
FROM {{timed_calls}}
QUALIFY place <= 10
