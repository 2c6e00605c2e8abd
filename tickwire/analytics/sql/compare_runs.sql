WITH runs AS (
    SELECT app_id, metric, app_name, started_at, count(*) AS calls, avg(long_value) / 1e9 AS mean_seconds
    FROM {{timed_calls}}
    JOIN (SELECT app_id, min(ts) AS started_at FROM {{identified_updates}} GROUP BY app_id) USING (app_id)
    LEFT JOIN (SELECT app_id, arg_max_null(app_name, registration_id) AS app_name FROM emitters GROUP BY app_id)
        USING (app_id)
    GROUP BY ALL
)
SELECT run.*, count(earlier.app_id) AS earlier_runs, median(earlier.mean_seconds) AS baseline_seconds,
       run.mean_seconds / nullif(baseline_seconds, 0) AS ratio
FROM runs run LEFT JOIN runs earlier
  ON earlier.app_name = nullif(run.app_name, '') AND earlier.metric = run.metric AND earlier.started_at < run.started_at
GROUP BY 1, 2, 3, 4, 5, 6
