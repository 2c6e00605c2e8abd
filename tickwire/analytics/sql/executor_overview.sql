WITH tagged AS (
    SELECT *, CASE WHEN prefixed THEN kind || ' ' || metric END AS tag,
           tag = 'gauge jvm.GC-Pauses.totalMillis' AND long_value IS NOT NULL AS is_gc,
           tag = 'timer executor.taskRunTime' AND long_value >= 0 AS is_task
    FROM {{identified_updates}}
), processes AS (
    SELECT app_id, executor_id, min(ts) AS first_ts, max(ts) AS last_ts,
           max(double_value) FILTER (tag = 'gauge jvm.heap.usage' AND isfinite(double_value)) AS peak_heap,
           (arg_max(long_value::HUGEINT, (us, seq)) FILTER (is_gc) - arg_min(long_value, (us, seq)) FILTER (is_gc))
               / (nullif(max(us) FILTER (is_gc) - min(us) FILTER (is_gc), 0) / 1000) AS gc_share,
           coalesce(sum(long_value) FILTER (tag = 'counter executor.rowsScanned'), 0)::BIGINT AS rows_scanned,
           coalesce(sum(long_value) FILTER (tag = 'meter ShuffleIO.bytesFetched'), 0)::BIGINT AS bytes_fetched,
           count(*) FILTER (is_task) AS tasks, coalesce(sum(long_value) FILTER (is_task), 0) / 1e9 AS task_seconds
    FROM tagged GROUP BY ALL
)
SELECT app_id, executor_id, host, processes.* EXCLUDE (app_id, executor_id), failed
FROM processes
LEFT JOIN {{current_registrations}} USING (app_id, executor_id)
LEFT JOIN executor_exits USING (app_id, executor_id)
