WITH ordered AS (
    SELECT *, lead(ts) OVER emitter AS next_ts, row_number() OVER emitter AS position
    FROM {{heap_readings}} WINDOW emitter AS (PARTITION BY app_id, executor_id ORDER BY ts, seq)
), high AS (
    SELECT *, position - row_number() OVER (PARTITION BY app_id, executor_id ORDER BY position) AS run
    FROM ordered WHERE heap_usage >= 0.85
)
SELECT arg_min(seq, position) AS first_seq, app_id, executor_id, min(ts) AS started_at, max(ts) AS ended_at,
       arg_max_null(next_ts, position) AS cleared_at, count(*) AS readings, max(heap_usage) AS peak
FROM high GROUP BY app_id, executor_id, run HAVING readings >= 3
