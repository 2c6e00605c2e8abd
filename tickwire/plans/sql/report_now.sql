WITH updates AS (FROM {{checked_updates}} WHERE status = 'accepted'),
ticks AS (SELECT app_id, executor_id, (max(us) // 1000000 + 1) * 1000000 AS tick FROM updates GROUP BY ALL),
snapshots AS (SELECT * REPLACE (report_ts AT TIME ZONE 'UTC' AS report_ts) FROM {{series_states}})
FROM {{report_snapshots}}
