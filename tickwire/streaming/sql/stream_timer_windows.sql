SELECT app_id, metric, make_timestamp((us // 15000000 - back) * 15000000) AS window_start, count(*) AS calls,
       avg(long_value) / 1e9 AS mean_seconds, max(long_value) / 1e9 AS max_seconds
FROM (SELECT *, unnest(range(4)) AS back FROM {{timed_calls}} WHERE received_at <= ts + INTERVAL 60 SECOND)
GROUP BY ALL
