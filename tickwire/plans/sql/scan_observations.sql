SELECT seq, app_id, executor_id, ts, kind, name, status, ids_from_name, copies FROM {{checked_updates}}
