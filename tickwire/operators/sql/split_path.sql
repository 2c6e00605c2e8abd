SELECT app_id, executor_id, name, (generate_subscripts(segments, 1) - 1)::INT AS position, unnest(segments) AS segment
FROM (SELECT *, string_split(rtrim(metric, '.'), '.') AS segments FROM {{strip_name_prefix}})
