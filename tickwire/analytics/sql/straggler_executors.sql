WITH executors AS (
    SELECT app_id, executor_id, count(*) AS tasks, avg(long_value) / 1e9 AS mean_seconds
    FROM {{timed_calls}} WHERE prefixed AND metric = 'executor.taskRunTime' GROUP BY ALL HAVING tasks >= 5
), compared AS (
    SELECT app_id, executor_id, tasks, count(*) OVER application AS peers, mean_seconds,
           median(mean_seconds) OVER application AS median_seconds
    FROM executors WINDOW application AS (PARTITION BY app_id)
)
SELECT *, mean_seconds / nullif(median_seconds, 0) AS ratio, coalesce(peers >= 3 AND ratio > 1.5, false) AS straggler
FROM compared
