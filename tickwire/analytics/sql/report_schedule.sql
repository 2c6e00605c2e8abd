WITH periods AS (
    SELECT app_id,
           CASE WHEN regexp_full_match(trim(poll_period, ' '), '[0-9]{1,6}') THEN nullif(poll_period::BIGINT, 0) END
           * CASE lower(trim(coalesce(poll_unit, 'seconds'), ' '))
                 WHEN 'seconds' THEN 1 WHEN 'minutes' THEN 60 WHEN 'hours' THEN 3600 END AS period
    FROM sink_settings
), updates AS (
    SELECT *, coalesce(period, 5) AS period_seconds, us // (period_seconds * 1000000) + 1 AS own_tick
    FROM {{identified_updates}} LEFT JOIN periods USING (app_id)
), ticks AS (
    SELECT app_id, executor_id, unnest(generate_series(min(own_tick), max(own_tick))) AS tick
    FROM updates GROUP BY app_id, executor_id
)
SELECT app_id, executor_id, make_timestamp(tick * period_seconds * 1000000) AS report_ts, period_seconds,
       count(*) FILTER (own_tick = tick) AS updates, count(DISTINCT (kind, name)) AS series
FROM ticks JOIN updates USING (app_id, executor_id)
WHERE own_tick <= tick
GROUP BY ALL
