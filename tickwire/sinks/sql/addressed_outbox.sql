SELECT * REPLACE (report_ts AT TIME ZONE 'UTC' AS report_ts), sink_settings.app_id IS NOT NULL AS configured,
       {{destination_is_down}} AS down
FROM (SELECT DISTINCT * FROM outbox) LEFT JOIN sink_settings USING (app_id) LEFT JOIN {{sink_route}} USING (app_id)
