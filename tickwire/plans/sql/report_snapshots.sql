WITH kept AS (
    SELECT *, json_type(try_cast(json_value AS JSON)) AS json_type FROM {{judged_leaves}} WHERE fate = 'kept'
), typed AS (
    SELECT *, CASE json_type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                             ELSE 'number' END AS value_type
    FROM kept
)
SELECT app_id, executor_id, report_date, host, app_name, coalesce(path, '') AS path,
       coalesce(value_type, 'empty') AS value_type,
       coalesce(long_value::DOUBLE, double_value, try_cast(json_value AS DOUBLE)) AS number_value,
       CASE WHEN value_type IN ('string', 'boolean') THEN try_cast(json_value AS JSON) ->> '$' END AS text_value
FROM {{report_envelope}} LEFT JOIN typed USING (app_id, executor_id, report_ts)
