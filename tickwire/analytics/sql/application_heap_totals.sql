WITH updates AS (
    FROM {{identified_updates}}
    WHERE kind = 'gauge' AND prefixed AND metric = 'jvm.heap.usedBytes' AND long_value IS NOT NULL
), held AS (
    SELECT app_id, executor_id, tick, arg_max(long_value, (us, seq)) AS bytes
    FROM updates JOIN {{five_second_ticks}} USING (app_id, executor_id) WHERE us < tick GROUP BY ALL
)
SELECT app_id, make_timestamp(tick) AS report_ts, count(*) AS emitters, sum(bytes)::BIGINT AS total_bytes,
       max(bytes) AS max_bytes, first(executor_id ORDER BY bytes DESC, executor_id) AS max_executor_id
FROM held GROUP BY ALL
