SELECT DISTINCT * REPLACE (report_ts AT TIME ZONE 'UTC' AS report_ts) FROM snapshots
