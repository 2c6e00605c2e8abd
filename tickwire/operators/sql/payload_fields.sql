SELECT app_id, executor_id, report_ts, kind, name, count, COLUMNS('^(min|max|mean|stddev|median)$') / 1e9,
       COLUMNS('^p([0-9]+)$') / 1e9 AS 'percentile_\1th',
       mean_rate AS rate_mean, m1_rate AS rate_1m, m5_rate AS rate_5m, m15_rate AS rate_15m
FROM {{distinct_snapshots}}
