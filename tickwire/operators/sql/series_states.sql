-- The state of each series of `updates` at each of its emitter's `ticks`, from all updates before that tick.
WITH covered AS (
    SELECT u.app_id, u.executor_id, kind, name, tick, seq, us, long_value, double_value, json_value,
           long_value::HUGEINT - min(long_value) OVER state AS excess,
           exp(-0.015 * (max(us) OVER state // 1000000 - us // 1000000)) AS weight,
           (us - min(us) OVER state) // 5000000 AS bucket,
           (tick - min(us) OVER state) // 5000000 - 1 AS last_bucket,
           CASE kind WHEN 'meter' THEN long_value WHEN 'counter' THEN long_value ELSE 1 END AS events
    FROM updates u JOIN ticks t ON u.app_id = t.app_id AND u.executor_id = t.executor_id AND us < tick
    WHERE kind = 'gauge' OR (kind IN ('counter', 'histogram', 'meter') AND long_value IS NOT NULL)
       OR (kind = 'timer' AND long_value >= 0)
    WINDOW state AS (PARTITION BY u.app_id, u.executor_id, kind, name, tick)
), totals AS (
    SELECT app_id, executor_id, kind, name, tick, count(*) AS updates,
           make_timestamp(min(us)) AS started_at, make_timestamp(max(us)) AS read_at,
           arg_max({'l': long_value, 'd': double_value, 'j': json_value}, (us, seq)) FILTER (kind = 'gauge') AS reading,
           (sum(events) FILTER (kind != 'gauge'))::BIGINT AS count
    FROM covered GROUP BY ALL
), shares AS (
    SELECT *, sum(weight * excess) OVER state / sum(weight) OVER state AS mean_excess,
           coalesce(sum(weight) OVER smaller, 0) / sum(weight) OVER state - 1e-9 AS share
    FROM covered WHERE kind IN ('histogram', 'timer')
    WINDOW state AS (PARTITION BY app_id, executor_id, kind, name, tick),
           smaller AS (PARTITION BY app_id, executor_id, kind, name, tick ORDER BY long_value
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), distributions AS (
    SELECT app_id, executor_id, kind, name, tick, min(long_value) AS min, max(long_value) AS max,
           sum(weight * long_value) / sum(weight) AS mean,
           sqrt(sum(weight * (excess - mean_excess) ** 2) / sum(weight)) AS stddev,
           max(long_value) FILTER (share <= 0.5) AS median, max(long_value) FILTER (share <= 0.75) AS p75,
           max(long_value) FILTER (share <= 0.95) AS p95, max(long_value) FILTER (share <= 0.98) AS p98,
           max(long_value) FILTER (share <= 0.99) AS p99, max(long_value) FILTER (share <= 0.999) AS p999
    FROM shares GROUP BY ALL
), pulls AS (
    SELECT *, [CASE WHEN bucket > last_bucket THEN 0
                    ELSE events / 5 * (CASE bucket WHEN 0 THEN 1 ELSE 1 - d END) * d ** (last_bucket - bucket) END
               FOR d IN [exp(-5 / 60), exp(-5 / 300), exp(-5 / 900)]] AS pull
    FROM covered WHERE kind IN ('meter', 'timer')
), rates AS (
    SELECT app_id, executor_id, kind, name, tick, sum(events) / ((max(tick) - min(us)) / 1e6) AS mean_rate,
           sum(pull[1]) AS m1_rate, sum(pull[2]) AS m5_rate, sum(pull[3]) AS m15_rate
    FROM pulls GROUP BY ALL
)
SELECT * EXCLUDE (tick, reading), make_timestamp(tick) AS report_ts,
       reading.l AS long_value, reading.d AS double_value, reading.j AS json_value
FROM totals
LEFT JOIN distributions USING (app_id, executor_id, kind, name, tick)
LEFT JOIN rates USING (app_id, executor_id, kind, name, tick)
