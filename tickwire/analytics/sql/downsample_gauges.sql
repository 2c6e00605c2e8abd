WITH readings AS (
    SELECT *, lead(us) OVER (PARTITION BY app_id, executor_id, name ORDER BY us, seq) AS until FROM {{gauge_readings}}
), minutes AS (
    SELECT app_id, executor_id, name, us // 60000000 * 60000000 AS opening, count(*) AS readings,
           min(value) AS min_value, max(value) AS max_value, arg_max(value, (us, seq)) AS latest_value
    FROM readings GROUP BY ALL
), shares AS (
    SELECT *, least(until, opening + 60000000) - greatest(us, opening) AS held
    FROM minutes JOIN readings USING (app_id, executor_id, name)
)
SELECT app_id, executor_id, name, make_timestamp(opening) AS minute_start, readings, min_value, max_value,
       latest_value, sum(value * (held / 60000000)) / (sum(held) / 60000000) AS held_mean
FROM shares WHERE held > 0
GROUP BY ALL
