SELECT seq, app_id, executor_id, name, ids_from_name FROM {{checked_updates}}
