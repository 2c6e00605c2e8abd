WITH names AS (
    SELECT app_id, executor_id, report_ts, count(*) FILTER (known) AS metrics,
           count(*) FILTER (known AND NOT starts_with(name, app_id || '.' || executor_id || '.')) AS unprefixed
    FROM (SELECT *, kind IN ('gauge', 'counter', 'histogram', 'meter', 'timer') AS known FROM {{distinct_snapshots}})
    GROUP BY ALL
), counts AS (
    SELECT app_id, executor_id, report_ts, metrics, unprefixed,
           count(*) FILTER (starts_with(replacing_path, path || '.')) AS below_scalar,
           count(*) FILTER (fate != 'replaced' AND NOT isfinite(double_value)) AS non_finite
    FROM names LEFT JOIN {{judged_leaves}} USING (app_id, executor_id, report_ts)
    GROUP BY ALL
)
SELECT *, unprefixed + below_scalar + non_finite = 0 AS passes FROM counts
