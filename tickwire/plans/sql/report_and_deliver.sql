WITH sizes AS (
    SELECT app_id, executor_id, report_ts, count(*) FILTER (fate = 'kept') AS leaves
    FROM {{format_report_date}} LEFT JOIN {{judged_leaves}} USING (app_id, executor_id, report_ts)
    GROUP BY ALL
), sent AS (
    SELECT app_id, executor_id, report_ts, url, coalesce(transport, 'none') AS transport, leaves,
           CASE WHEN coalesce(transport, 'none') = 'none' THEN 'disabled'
                WHEN {{destination_is_down}} THEN 'failed' ELSE 'sent' END AS outcome
    FROM sizes LEFT JOIN sink_settings USING (app_id) LEFT JOIN {{sink_route}} USING (app_id)
)
SELECT * EXCLUDE (leaves), CASE outcome WHEN 'sent' THEN leaves END AS leaf_count FROM sent
