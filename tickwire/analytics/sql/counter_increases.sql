WITH steps AS (
    SELECT *, lag(count) OVER series AS earlier, (epoch_us(report_ts) - epoch_us(lag(report_ts) OVER series)) / 1e6 AS seconds
    FROM {{distinct_snapshots}} WHERE kind IN ('counter', 'histogram', 'meter', 'timer') AND count IS NOT NULL
    WINDOW series AS (PARTITION BY app_id, executor_id, kind, name ORDER BY report_ts)
)
SELECT app_id, executor_id, report_ts, kind, name, seconds, count < earlier AND kind != 'counter' AS restarted,
       CASE WHEN restarted THEN count ELSE count - earlier END AS increase, increase / seconds AS per_second
FROM steps WHERE earlier IS NOT NULL
