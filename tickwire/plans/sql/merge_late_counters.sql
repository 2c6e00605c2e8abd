WITH ticks AS (
    SELECT app_id, executor_id, name, make_timestamp((us // 5000000 + 1) * 5000000) AS report_ts,
           sum(long_value) AS change, sum(long_value) FILTER (received_at <= ts + INTERVAL 60 SECOND) AS on_time
    FROM {{identified_updates}} WHERE kind = 'counter' AND long_value IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT app_id, executor_id, name, report_ts, (sum(change) OVER so_far)::BIGINT AS total,
           CASE WHEN on_time IS NOT NULL THEN (sum(on_time) OVER so_far)::BIGINT END AS first_total
    FROM ticks WINDOW so_far AS (PARTITION BY app_id, executor_id, name ORDER BY report_ts)
)
SELECT *, CASE WHEN first_total IS NULL THEN 'inserted' WHEN total != first_total THEN 'updated'
               ELSE 'unchanged' END AS action
FROM totals
