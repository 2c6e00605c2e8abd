WITH updates AS {{identified_updates}}, sorted AS (
    SELECT app_id, executor_id, name, make_timestamp(tick) AS report_ts, count(*) AS n, list_sort(list(long_value)) AS v
    FROM updates JOIN {{five_second_ticks}} USING (app_id, executor_id)
    WHERE kind = 'histogram' AND long_value IS NOT NULL AND us < tick
    GROUP BY ALL
)
SELECT app_id, executor_id, name, report_ts, n AS count, v[500 * n // 1000 + 1] AS median,
       v[750 * n // 1000 + 1] AS p75, v[950 * n // 1000 + 1] AS p95, v[980 * n // 1000 + 1] AS p98,
       v[990 * n // 1000 + 1] AS p99, v[999 * n // 1000 + 1] AS p999
FROM sorted
