WITH marked AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY app_id, executor_id ORDER BY us) > 30000000, true) AS opens
    FROM {{identified_updates}} WHERE received_at <= ts + INTERVAL 60 SECOND
)
SELECT app_id, executor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS updates
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY app_id, executor_id ORDER BY us) AS session FROM marked)
GROUP BY app_id, executor_id, session
