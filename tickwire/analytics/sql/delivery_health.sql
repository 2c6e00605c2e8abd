SELECT url, date_trunc('hour', attempted_at) AS hour_start, count(*) AS attempts, count(DISTINCT report_id) AS reports,
       count(error) AS io_errors, count(*) FILTER (error IS NULL AND NOT succeeded) AS http_errors,
       count(*) FILTER (succeeded AND turn > 1) AS double_deliveries, avg((NOT succeeded)::INT) AS failure_share,
       avg(elapsed_ms) AS mean_ms, max(elapsed_ms) AS max_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id, succeeded ORDER BY attempted_at, attempt_id) AS turn
    FROM {{judged_attempts}}
)
GROUP BY ALL
