WITH metrics AS (
    SELECT s.*, ord, path AS metric_path
    FROM {{distinct_snapshots}} s
    JOIN {{order_metrics}} USING (app_id, executor_id, report_ts, kind, name)
    JOIN {{sanitize_path}} USING (app_id, executor_id, name)
), leaves AS (
    SELECT *, '' AS field, long_value AS l, CASE WHEN long_value IS NULL THEN {{narrowed_double_value}} END AS d,
           CASE WHEN long_value IS NULL AND double_value IS NULL THEN json_value END AS j
    FROM metrics WHERE kind = 'gauge'
    UNION ALL
    SELECT *, CASE kind WHEN 'counter' THEN '' ELSE '.count' END, count, NULL, NULL FROM metrics WHERE kind != 'gauge'
    UNION ALL
    SELECT *, unnest(['.min', '.max', '.mean', '.stddev', '.median', '.percentile.75th', '.percentile.95th',
                      '.percentile.98th', '.percentile.99th', '.percentile.999th']),
           NULL, unnest([min, max, mean, stddev, median, p75, p95, p98, p99, p999]) / 1e9, NULL
    FROM metrics WHERE kind IN ('histogram', 'timer')
    UNION ALL
    SELECT *, unnest(['.rate.mean', '.rate.1m', '.rate.5m', '.rate.15m']),
           NULL, unnest([mean_rate, m1_rate, m5_rate, m15_rate]), NULL
    FROM metrics WHERE kind IN ('meter', 'timer')
)
SELECT app_id, executor_id, report_ts, ord, metric_path, metric_path || field AS path,
       l AS long_value, d AS double_value, j AS json_value
FROM leaves
