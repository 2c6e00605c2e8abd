WITH latest AS (
    SELECT * FROM {{distinct_snapshots}} JOIN {{strip_name_prefix}} USING (app_id, executor_id, name)
    WHERE kind = 'timer' AND count > 0 AND isfinite(min) AND isfinite(max) AND isfinite(mean) AND isfinite(stddev)
    QUALIFY row_number() OVER (PARTITION BY app_id, executor_id, name ORDER BY report_ts DESC) = 1
), pooled AS (
    SELECT *, sum(count * mean) OVER pool / sum(count) OVER pool AS pooled_mean
    FROM latest WINDOW pool AS (PARTITION BY app_id, metric)
)
SELECT app_id, metric, count(*) AS series, sum(count)::BIGINT AS calls, min(min) / 1e9 AS min_seconds,
       max(max) / 1e9 AS max_seconds, max(pooled_mean) / 1e9 AS mean_seconds,
       sqrt(sum(count * (stddev ** 2 + (mean - pooled_mean) ** 2)) / sum(count)) / 1e9 AS stddev_seconds
FROM pooled GROUP BY ALL
