-- Every leaf compared with every later metric of its report.
WITH leaves AS {{union_kinds}},
metrics AS (SELECT DISTINCT app_id, executor_id, report_ts, ord, metric_path FROM leaves),
hit AS (
    SELECT l.*, min(m.ord) AS replaced_by, arg_min(m.metric_path, m.ord) AS replacing_path
    FROM leaves l LEFT JOIN metrics m
      ON l.app_id = m.app_id AND l.executor_id = m.executor_id AND l.report_ts = m.report_ts AND m.ord > l.ord
     AND (starts_with(l.path || '.', m.metric_path || '.') OR starts_with(m.metric_path, l.path || '.'))
    GROUP BY ALL
)
SELECT *, CASE WHEN replaced_by IS NOT NULL THEN 'replaced'
               WHEN long_value IS NOT NULL OR isfinite(double_value) THEN 'kept'
               WHEN json_type(try_cast(json_value AS JSON)) != 'NULL' THEN 'kept'
               ELSE 'empty' END AS fate
FROM hit
