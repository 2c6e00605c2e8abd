WITH spans AS (
    SELECT app_id, executor_id, name, us // 10000000 AS span, arg_max(value, (us, seq)) AS value
    FROM {{gauge_readings}} WHERE abs(value) < 1e100 GROUP BY ALL
), pairs AS (
    SELECT app_id, executor_id, a.name AS name_a, b.name AS name_b,
           a.value - min(a.value) OVER pair AS x, b.value - min(b.value) OVER pair AS y
    FROM spans a JOIN spans b USING (app_id, executor_id, span) WHERE a.name < b.name
    WINDOW pair AS (PARTITION BY app_id, executor_id, a.name, b.name)
)
SELECT app_id, executor_id, name_a, name_b, count(*) AS spans, corr(x, y) AS correlation
FROM pairs GROUP BY ALL
HAVING count(*) >= 10 AND max(x) > 0 AND max(y) > 0 AND abs(correlation) >= 0.7 - 1e-9
