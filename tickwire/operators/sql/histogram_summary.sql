SELECT app_id, executor_id, name, report_ts, count(*) AS count, min(long_value) AS min, max(long_value) AS max,
       avg(long_value) AS mean, stddev_pop((long_value::HUGEINT - least)::DOUBLE) AS stddev
FROM (
    WITH updates AS {{identified_updates}}
    SELECT *, make_timestamp(tick) AS report_ts,
           min(long_value) OVER (PARTITION BY app_id, executor_id, name, tick) AS least
    FROM updates JOIN {{five_second_ticks}} USING (app_id, executor_id)
    WHERE kind = 'histogram' AND long_value IS NOT NULL AND us < tick
)
GROUP BY ALL
