SELECT app_id, executor_id, host, app_name, true AS registered
FROM emitters
QUALIFY row_number() OVER (PARTITION BY app_id, executor_id ORDER BY registration_id DESC) = 1
