SELECT DISTINCT app_id, executor_id, report_ts, strftime(report_ts, '%Y-%m-%dT%H:%M:%S.%g+0000') AS report_date,
       year(report_ts::DATE + (6 - dayofweek(report_ts))::INT) || report_date[5:] AS week_year_date
FROM {{distinct_snapshots}}
