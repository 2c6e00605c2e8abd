SELECT DISTINCT seq, app_id, executor_id, host, coalesce(app_name, '') AS app_name,
       coalesce(registered, false) AS registered
FROM observations LEFT JOIN {{current_registrations}} USING (app_id, executor_id)
