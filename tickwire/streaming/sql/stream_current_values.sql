SELECT app_id, executor_id, kind, name, count(*) OVER series AS updates, ts AS last_ts,
       (CASE kind WHEN 'gauge' THEN long_value ELSE sum(long_value) OVER series END)::BIGINT AS long_value,
       CASE kind WHEN 'gauge' THEN double_value END AS double_value,
       CASE kind WHEN 'gauge' THEN json_value END AS json_value
FROM {{identified_updates}}
WHERE kind = 'gauge' OR (kind = 'counter' AND long_value IS NOT NULL)
WINDOW series AS (PARTITION BY app_id, executor_id, kind, name)
QUALIFY row_number() OVER (PARTITION BY app_id, executor_id, kind, name ORDER BY ts DESC, seq DESC) = 1
