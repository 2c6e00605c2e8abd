WITH neighbours AS (
    SELECT app_id, executor_id, lag(report_ts) OVER (PARTITION BY app_id, executor_id ORDER BY report_ts) AS gap_start,
           report_ts AS gap_end
    FROM (SELECT DISTINCT app_id, executor_id, report_ts FROM {{distinct_snapshots}})
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS seconds, floor(seconds / 5 + 0.5)::BIGINT - 1 AS missed
FROM neighbours WHERE seconds > 7.5
