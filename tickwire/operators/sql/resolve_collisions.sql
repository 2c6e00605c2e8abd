SELECT app_id, executor_id, report_ts, ord, path, fate, replaced_by FROM {{judged_leaves}}
