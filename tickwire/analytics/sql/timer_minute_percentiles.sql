SELECT app_id, metric, minute_start, n AS calls, v[500 * n // 1000 + 1] AS median, v[750 * n // 1000 + 1] AS p75,
       v[950 * n // 1000 + 1] AS p95, v[980 * n // 1000 + 1] AS p98, v[990 * n // 1000 + 1] AS p99,
       v[999 * n // 1000 + 1] AS p999
FROM (
    SELECT app_id, metric, date_trunc('minute', ts) AS minute_start, count(*) AS n, list_sort(list(long_value)) AS v
    FROM {{timed_calls}} GROUP BY ALL
)
