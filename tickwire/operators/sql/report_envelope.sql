SELECT app_id, executor_id, report_ts, host, coalesce(app_name, '') AS app_name, report_date, week_year_date,
       '{' || coalesce('"hostName":' || to_json(host) || ',', '')
           || '"application":' || json_object('name', coalesce(app_name, ''), 'id', app_id)
           || ',"executor":' || json_object('id', executor_id)
           || ',"date":"' || report_date || '","metrics":{}}' AS json
FROM {{format_report_date}} LEFT JOIN {{current_registrations}} USING (app_id, executor_id)
