SELECT app_id, executor_id, report_ts, kind, name,
       row_number() OVER (PARTITION BY app_id, executor_id, report_ts ORDER BY place, name)::INT AS ord
FROM (
    SELECT *, list_position(['gauge', 'counter', 'histogram', 'meter', 'timer'], kind) AS place
    FROM {{distinct_snapshots}}
)
WHERE place > 0
