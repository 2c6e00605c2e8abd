SELECT app_id, executor_id, started_at, state, reports * (state = 'running')::INT AS sent, reports - sent AS unsent,
       CASE WHEN sent > 0 AND transport = 'http' THEN '1.0' END AS sink_version,
       CASE WHEN sent > 0 AND transport = 'http' THEN '3.5.1' END AS spark_version,
       CASE WHEN sent > 0 AND transport = 'http' THEN '17.0.9' END AS runtime_version
FROM (
    SELECT app_id, executor_id, transport, report_ts AS started_at, count(*) OVER process AS reports,
           CASE WHEN NOT configured THEN 'no_settings' WHEN transport = 'none' THEN 'bad_url'
                WHEN down THEN 'open_failed' ELSE 'running' END AS state
    FROM {{addressed_outbox}}
    WINDOW process AS (PARTITION BY app_id, executor_id)
    QUALIFY row_number() OVER (process ORDER BY report_ts) = 1
)
