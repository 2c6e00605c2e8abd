SELECT app_id, executor_id, name, starts_with(name, app_id || '.' || executor_id || '.') AS prefixed, metric,
       {{snake_cased_text}} AS path, len(string_split(text, '.'))::INT AS depth, blind_metric
FROM (SELECT *, rtrim(metric, '.') AS text FROM {{strip_name_prefix}})
